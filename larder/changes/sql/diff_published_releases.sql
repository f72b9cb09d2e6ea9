-- uses: amounts_per_code
SELECT code, nutrient_name,
       CASE WHEN earlier.code IS NULL THEN 'added' WHEN later.code IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       earlier.amount AS old_value, later.amount AS new_value
FROM (
    SELECT code, name AS nutrient_name, max(value_per_100g) FILTER (isfinite(value_per_100g)) AS amount
    FROM previous_food_nutrients
    JOIN previous_foods ON previous_foods.id = food_id
    JOIN previous_nutrients ON previous_nutrients.id = nutrient_id
    WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL
) earlier
FULL JOIN amounts_per_code later USING (code, nutrient_name)
WHERE earlier.code IS NULL OR later.code IS NULL OR earlier.amount IS DISTINCT FROM later.amount
