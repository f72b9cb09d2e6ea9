-- uses: amounts_per_food, food_macro_table
SELECT food_id, rule, observed, expected
FROM (
    SELECT food_id, 'mass' AS rule, sum(amount) AS observed, 100::DOUBLE AS expected, 5::DOUBLE AS allowance
    FROM amounts_per_food
    WHERE nutrient_name IN ('粗蛋白', '粗脂肪', '總碳水化合物', '水分', '灰分')
    GROUP BY food_id HAVING count(*) = 5
    UNION ALL
    SELECT food_id, 'energy', energy, 4 * protein + 9 * fat + 4 * carbohydrate AS kcal, greatest(10, 0.2 * kcal)
    FROM food_macro_table
)
WHERE round(abs(observed - expected), 6) > round(allowance, 6)
