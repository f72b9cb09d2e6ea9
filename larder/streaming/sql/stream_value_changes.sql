-- uses: value_events
SELECT code, nutrient_name, value_per_100g, deleted, change_id
FROM value_events
QUALIFY row_number() OVER (PARTITION BY code, nutrient_name ORDER BY changed_at DESC NULLS LAST) = 1
