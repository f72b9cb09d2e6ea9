-- uses: folded_food_texts
SELECT food_id, name_zh, nutrient_id, name AS nutrient_name, value_per_100g, unit
FROM food_nutrients JOIN foods ON foods.id = food_id JOIN nutrients ON nutrients.id = nutrient_id
WHERE contains(name, '維生素') AND food_id IN (SELECT food_id FROM folded_food_texts WHERE contains(text, 'chicken'))
