WITH cells(table_name, column_name, cell) AS (
    SELECT 'categories', 'name', name FROM categories
    UNION ALL SELECT 'nutrient_categories', 'name', name FROM nutrient_categories
    UNION ALL SELECT 'nutrients', 'name', name FROM nutrients
    UNION ALL SELECT 'foods', 'code', code FROM foods
    UNION ALL SELECT 'foods', 'name_zh', name_zh FROM foods
    UNION ALL SELECT 'food_nutrients', 'food_id,nutrient_id', food_id || ',' || nutrient_id FROM food_nutrients
), rules AS (
    SELECT table_name, column_name, unnest(applied) AS rule
    FROM (VALUES
        ('categories', 'name', ['not_null', 'unique']),
        ('nutrient_categories', 'name', ['not_null', 'unique']),
        ('nutrients', 'name', ['not_null', 'unique']),
        ('foods', 'code', ['not_null', 'unique']),
        ('foods', 'name_zh', ['not_null']),
        ('food_nutrients', 'food_id,nutrient_id', ['unique'])
    ) AS intended(table_name, column_name, applied)
)
SELECT table_name, column_name, rule, CASE rule WHEN 'unique' THEN count(cell) FILTER (n > 1) END AS bad_keys,
       coalesce(sum(n) FILTER (if(rule = 'unique', cell IS NOT NULL AND n > 1, cell IS NULL)), 0)::BIGINT AS bad_rows,
       bad_rows = 0 AS passed
FROM rules LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, rule
