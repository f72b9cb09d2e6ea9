SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'foods' AS table_name, 'category_id' AS column_name, category_id AS missing_id
    FROM foods ANTI JOIN categories ON categories.id = category_id
    UNION ALL
    SELECT 'nutrients', 'category_id', category_id
    FROM nutrients ANTI JOIN nutrient_categories ON nutrient_categories.id = category_id
    UNION ALL
    SELECT 'food_nutrients', 'food_id', food_id FROM food_nutrients ANTI JOIN foods ON id = food_id
    UNION ALL
    SELECT 'food_nutrients', 'nutrient_id', nutrient_id FROM food_nutrients ANTI JOIN nutrients ON id = nutrient_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
