-- uses: amounts_per_food
WITH cooked AS (
    SELECT id AS food_id, category_id, ['油炸', '烘烤', '煙燻', '水煮', '清蒸', '生鮮'] AS words,
           coalesce(
               list_filter(words, lambda word: contains(name_zh, word))[1],
               list_filter(words, lambda word: contains(description, word))[1]
           ) AS method
    FROM foods
), summary AS (
    SELECT category_id, method, nutrient_name, count(*) AS food_count,
           min(amount) AS min_value, avg(amount) AS mean_value, max(amount) AS max_value
    FROM cooked JOIN amounts_per_food USING (food_id)
    WHERE method IS NOT NULL AND category_id IS NOT NULL AND nutrient_name IN ('熱量', '粗脂肪', '鈉')
    GROUP BY ALL
)
SELECT summary.*, summary.mean_value / raw.mean_value AS ratio_to_raw
FROM summary
LEFT JOIN (SELECT * FROM summary WHERE method = '生鮮' AND mean_value > 0) raw USING (category_id, nutrient_name)
