-- uses: named_values
SELECT 'by_id' AS question, name AS nutrient_name, value_per_100g AS value, unit
FROM food_nutrients JOIN nutrients ON id = nutrient_id WHERE food_id = 1
UNION ALL
SELECT 'by_name', name, value_per_100g, unit
FROM food_nutrients JOIN nutrients ON id = nutrient_id
WHERE food_id IN (SELECT id FROM foods WHERE name_zh = '家常嫩雞柳')
UNION ALL
SELECT 'recipe', nutrient_name, round(sum(value::DECIMAL(19, 6) * grams) * 0.01, 1)::DOUBLE, unit
FROM named_values JOIN (VALUES ('家常香粳飯', 200), ('家常嫩雞柳', 120), ('家常炒菜油', 10)) lines(name_zh, grams) USING (name_zh)
WHERE nutrient_name IN ('熱量', '粗蛋白', '粗脂肪', '總碳水化合物')
GROUP BY nutrient_name, unit
