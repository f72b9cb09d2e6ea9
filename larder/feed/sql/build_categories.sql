-- uses: clean_feed
SELECT rank() OVER (ORDER BY category) AS id, category AS name
FROM clean_feed
GROUP BY category HAVING category IS NOT NULL
