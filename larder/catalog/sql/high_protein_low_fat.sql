-- uses: food_macro_table
SELECT (row_number() OVER (ORDER BY protein DESC, food_id))::INTEGER AS place,
       food_id, foods.name_zh, name AS category, protein, fat
FROM food_macro_table JOIN foods ON foods.id = food_id JOIN categories ON categories.id = category_id
WHERE protein > 20 AND fat < 5
QUALIFY place <= 10
