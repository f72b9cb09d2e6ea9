-- uses: trimmed_feed, feed_numbers
SELECT code, name_zh, nullif(name_en, '') AS name_en, category, nullif(alias, '') AS alias,
       nullif(description, '') AS description, waste.number AS waste_rate, serving.number AS serving_size,
       replace(nutrient_category, '  ', ' ') AS nutrient_category, nutrient_name, nullif(unit, '') AS unit,
       value_raw, TRY_CAST(round(samples.number) AS INTEGER) AS sample_count,
       deviation.number AS std_deviation
FROM trimmed_feed t
LEFT JOIN feed_numbers waste ON waste.text = replace(replace(t.waste_rate, '%', ''), chr(12288), '')
LEFT JOIN feed_numbers serving ON serving.text = replace(replace(t.serving_size, '克', ''), chr(12288), '')
LEFT JOIN feed_numbers samples ON samples.text = t.sample_count
LEFT JOIN feed_numbers deviation ON deviation.text = t.std_deviation
