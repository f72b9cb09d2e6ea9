-- uses: value_events, valid_changes
SELECT code, nutrient_name, (count(*) FILTER (NOT deleted) OVER timeline)::INTEGER AS version_no,
       value_per_100g, changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, change_id
FROM value_events SEMI JOIN valid_changes USING (code, nutrient_name)
WINDOW timeline AS (PARTITION BY code, nutrient_name ORDER BY changed_at NULLS FIRST)
QUALIFY NOT deleted
