-- uses: index_food_trigrams
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY food_id) AS size
    FROM (SELECT DISTINCT food_id, gram FROM index_food_trigrams WHERE field = 'name_zh')
)
SELECT a.food_id, b.food_id AS other_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.food_id < b.food_id
GROUP BY a.food_id, b.food_id, a.size, b.size HAVING similarity >= 0.7
