-- uses: food_macro_table
SELECT food_id, foods.code, foods.name_zh, name AS category, sodium
FROM food_macro_table JOIN foods ON foods.id = food_id LEFT JOIN categories ON categories.id = category_id
WHERE sodium < 120
