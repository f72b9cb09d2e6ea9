-- uses: clean_feed
SELECT rank() OVER (ORDER BY nutrient_category) AS id, nutrient_category AS name
FROM clean_feed
GROUP BY nutrient_category HAVING nutrient_category IS NOT NULL
