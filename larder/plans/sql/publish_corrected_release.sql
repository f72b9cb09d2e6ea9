-- uses: valid_changes
WITH covered AS (
    SELECT foods.id AS food_id, nutrients.id AS nutrient_id, value_per_100g, deleted
    FROM valid_changes JOIN foods USING (code) JOIN nutrients ON name = nutrient_name
    QUALIFY row_number() OVER (PARTITION BY foods.id, nutrients.id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT 'v20250701' AS version, * FROM food_nutrients ANTI JOIN covered USING (food_id, nutrient_id)
UNION ALL
SELECT 'v20250701', food_id, nutrient_id, value_per_100g, NULL, NULL FROM covered WHERE NOT deleted
