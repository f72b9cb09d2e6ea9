-- uses: clean_feed, feed_numbers, ratio_components
SELECT code, component AS nutrient_name, number AS value_per_100g, sample_count, std_deviation
FROM (
    SELECT *, regexp_replace(string_split(value_raw, '/')[piece], '^\p{Zs}+|\p{Zs}+$', '', 'g') AS text
    FROM clean_feed JOIN ratio_components ON nutrient_name = 'P/M/S'
    WHERE len(string_split(value_raw, '/')) >= 3
)
LEFT JOIN feed_numbers USING (text)
