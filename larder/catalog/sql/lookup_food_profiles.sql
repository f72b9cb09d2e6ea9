SELECT request_id, food_id, nutrient_id, name AS nutrient_name, value_per_100g, unit
FROM catalog_requests
JOIN foods ON name_zh = term
JOIN food_nutrients ON food_id = foods.id
JOIN nutrients ON nutrients.id = nutrient_id
WHERE kind = 'lookup' AND (coalesce(len(nutrient_names), 0) = 0 OR list_contains(nutrient_names, name))
