SELECT category_id, name AS category, foods.id AS food_id, name_zh, code
FROM foods JOIN categories ON categories.id = category_id
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY foods.id) <= 10
