WITH contributions AS (
    SELECT category_id, nutrient_id, max(value_per_100g) AS value
    FROM food_nutrients JOIN foods ON id = food_id
    WHERE isfinite(value_per_100g)
    GROUP BY food_id, category_id, nutrient_id
)
SELECT scope, category_id, nutrient_id, count(*) AS food_count, min(value) AS min_value,
       median(value) AS median_value, avg(value) AS mean_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value
FROM (
    SELECT 'category' AS scope, * FROM contributions
    UNION ALL SELECT 'all', NULL, nutrient_id, value FROM contributions
)
GROUP BY ALL
