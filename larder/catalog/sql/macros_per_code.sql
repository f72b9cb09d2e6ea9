-- uses: food_macro_table
SELECT code, first(name_zh ORDER BY food_id) AS name_zh, max(energy) AS energy, max(protein) AS protein,
       max(fat) AS fat, max(carbohydrate) AS carbohydrate, max(sodium) AS sodium
FROM food_macro_table
GROUP BY code
