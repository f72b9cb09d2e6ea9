-- uses: named_values
SELECT recipe_id, nutrient_name, unit, value, if(isfinite(grams), grams, NULL) AS grams,
       least(greatest(if(isfinite(waste_rate), waste_rate, 0), 0), 100) AS waste
FROM recipe_items JOIN named_values ON name_zh = ingredient
WHERE nutrient_name IN ('熱量', '粗蛋白', '粗脂肪', '總碳水化合物')
