SELECT food_id, code, name_zh, categories.name AS category, nutrient_id, nutrients.name AS nutrient_name,
       nutrient_categories.name AS nutrient_category, unit, value_per_100g, sample_count, std_deviation
FROM food_nutrients
JOIN foods ON foods.id = food_id
JOIN nutrients ON nutrients.id = nutrient_id
LEFT JOIN categories ON categories.id = foods.category_id
LEFT JOIN nutrient_categories ON nutrient_categories.id = nutrients.category_id
