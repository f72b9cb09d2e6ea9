-- uses: clean_feed, feed_numbers, split_ratio_values
SELECT * FROM split_ratio_values
UNION ALL
SELECT code, nutrient_name, number, sample_count, std_deviation
FROM clean_feed LEFT JOIN feed_numbers ON text = value_raw
WHERE nutrient_name <> 'P/M/S'
