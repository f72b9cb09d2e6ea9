SELECT foods.id AS food_id, code, name_zh, name_en, name AS category
FROM foods JOIN categories ON categories.id = category_id
WHERE contains(name_zh, '雞')
ORDER BY food_id LIMIT 20
