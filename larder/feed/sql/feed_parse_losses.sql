-- uses: trimmed_feed, feed_numbers
WITH cells AS (
    SELECT code, 'waste_rate' AS field, waste_rate AS raw_text,
           replace(replace(waste_rate, '%', ''), chr(12288), '') AS text
    FROM trimmed_feed
    UNION ALL
    SELECT code, 'serving_size', serving_size, replace(replace(serving_size, '克', ''), chr(12288), '')
    FROM trimmed_feed
    UNION ALL SELECT code, 'sample_count', sample_count, sample_count FROM trimmed_feed
    UNION ALL SELECT code, 'std_deviation', std_deviation, std_deviation FROM trimmed_feed
    UNION ALL SELECT code, 'value_raw', value_raw, value_raw FROM trimmed_feed WHERE nutrient_name <> 'P/M/S'
)
SELECT field, raw_text, count(*) AS row_count, count(DISTINCT code) AS code_count
FROM cells LEFT JOIN feed_numbers USING (text)
WHERE raw_text <> ''
  AND (number IS NULL OR field = 'sample_count' AND TRY_CAST(round(number) AS INTEGER) IS NULL)
GROUP BY ALL
