-- uses: amounts_per_food
SELECT id AS food_id, code, name_zh,
       max(amount) FILTER (nutrient_name = '熱量') AS energy,
       max(amount) FILTER (nutrient_name = '粗蛋白') AS protein,
       max(amount) FILTER (nutrient_name = '粗脂肪') AS fat,
       max(amount) FILTER (nutrient_name = '總碳水化合物') AS carbohydrate,
       max(amount) FILTER (nutrient_name = '鈉') AS sodium
FROM foods LEFT JOIN amounts_per_food ON amounts_per_food.food_id = id
GROUP BY ALL
