-- The measurements whose food and nutrient exist. A value that is not finite is unknown.
SELECT food_id, code, name_zh, foods.category_id, waste_rate, nutrient_id, name AS nutrient_name, unit,
       CASE WHEN isfinite(value_per_100g) THEN value_per_100g END AS value
FROM food_nutrients
JOIN foods ON foods.id = food_id
JOIN nutrients ON nutrients.id = nutrient_id
