-- uses: feed_measurements
SELECT code, nutrient_name, count(value_per_100g) AS value_count,
       min(value_per_100g) AS min_value, max(value_per_100g) AS max_value
FROM feed_measurements
WHERE code IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value_per_100g) > 1
