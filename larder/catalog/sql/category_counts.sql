SELECT (row_number() OVER (ORDER BY food_count DESC, category_id))::INTEGER AS place, *
FROM (
    SELECT id AS category_id, name,
           (SELECT count(*) FROM foods WHERE foods.category_id = categories.id) AS food_count
    FROM categories
)
