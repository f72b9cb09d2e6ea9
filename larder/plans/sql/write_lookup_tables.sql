WITH lookups(table_name, column_name) AS (VALUES
    ('foods', 'category_id'), ('foods', 'name_zh'), ('foods', 'code'),
    ('nutrients', 'category_id'), ('nutrients', 'name'),
    ('food_nutrients', 'food_id'), ('food_nutrients', 'nutrient_id')
), cells(table_name, column_name, cell) AS (
    SELECT 'foods', 'category_id', category_id::VARCHAR FROM foods
    UNION ALL SELECT 'foods', 'name_zh', name_zh FROM foods
    UNION ALL SELECT 'foods', 'code', code FROM foods
    UNION ALL SELECT 'nutrients', 'category_id', category_id::VARCHAR FROM nutrients
    UNION ALL SELECT 'nutrients', 'name', name FROM nutrients
    UNION ALL SELECT 'food_nutrients', 'food_id', food_id::VARCHAR FROM food_nutrients
    UNION ALL SELECT 'food_nutrients', 'nutrient_id', nutrient_id::VARCHAR FROM food_nutrients
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows, count(cell) AS distinct_keys,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS largest_key_rows
FROM lookups LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
