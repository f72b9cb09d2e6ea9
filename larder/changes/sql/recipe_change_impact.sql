-- uses: macros_per_code, apply_value_changes
SELECT recipe_id, count(*) FILTER (energy IS DISTINCT FROM value_per_100g) AS changed_lines,
       sum(energy * grams / 100) AS old_energy, sum(value_per_100g * grams / 100) AS new_energy
FROM recipe_items
JOIN (SELECT name_zh AS ingredient, first(code ORDER BY id) AS code FROM foods GROUP BY name_zh) USING (ingredient)
LEFT JOIN macros_per_code USING (code)
LEFT JOIN (SELECT * FROM apply_value_changes WHERE nutrient_name = '熱量') USING (code)
WHERE isfinite(grams) AND grams > 0
GROUP BY recipe_id HAVING changed_lines > 0
