-- uses: clean_feed, feed_numbers, ratio_components, build_foods, build_nutrients
WITH sorted AS MATERIALIZED (
    SELECT row_number() OVER () AS line, code, nutrient_name, value_raw,
           CASE WHEN code IS NULL THEN 'no_code'
                WHEN nutrient_name IS NULL THEN 'no_nutrient'
                WHEN nutrient_name <> 'P/M/S' THEN 'plain'
                WHEN len(string_split(value_raw, '/')) >= 3 THEN 'ratio'
                ELSE 'bad_ratio' END AS outcome
    FROM clean_feed
), pieces AS (
    SELECT line, code, nutrient_name AS name, value_raw AS text FROM sorted WHERE outcome = 'plain'
    UNION ALL
    SELECT line, code, component, regexp_replace(string_split(value_raw, '/')[piece], '^\p{Zs}+|\p{Zs}+$', '', 'g')
    FROM sorted JOIN ratio_components ON outcome = 'ratio'
), given AS (
    SELECT line, count(*) AS facts, count(*) - count(number) AS null_facts
    FROM pieces JOIN build_foods USING (code) JOIN build_nutrients USING (name)
    LEFT JOIN feed_numbers USING (text)
    GROUP BY line
)
SELECT outcome, count(line) AS feed_rows, coalesce(sum(facts), 0)::BIGINT AS fact_rows,
       coalesce(sum(null_facts), 0)::BIGINT AS null_fact_rows,
       count(*) FILTER (facts > CASE outcome WHEN 'ratio' THEN 3 ELSE 1 END) AS multiplied_rows
FROM (SELECT unnest(['no_code', 'no_nutrient', 'bad_ratio', 'ratio', 'plain']) AS outcome)
LEFT JOIN sorted USING (outcome)
LEFT JOIN given USING (line)
GROUP BY outcome
