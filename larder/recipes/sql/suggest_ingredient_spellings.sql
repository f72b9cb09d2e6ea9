-- uses: resolve_ingredients, nearest_food_names
SELECT ingredient, nearest.food_id, name_zh, distance, line_count
FROM resolve_ingredients
JOIN nearest_food_names nearest ON query = regexp_replace(ingredient, '^\p{Zs}+|\p{Zs}+$', '', 'g')
WHERE matched_by = 'none'
