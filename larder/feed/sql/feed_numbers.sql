-- uses: trimmed_feed
-- Every text of the feed that is a number, with its value.
WITH texts AS (
    SELECT unnest([
        replace(replace(waste_rate, '%', ''), chr(12288), ''),
        replace(replace(serving_size, '克', ''), chr(12288), ''),
        sample_count, std_deviation, value_raw
    ]) AS text
    FROM trimmed_feed
    UNION
    SELECT regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g')
    FROM (SELECT unnest(string_split(value_raw, '/')) AS piece FROM trimmed_feed)
)
SELECT text, TRY_CAST(text AS DOUBLE) AS number
FROM texts
WHERE regexp_full_match(text, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
  AND isfinite(TRY_CAST(text AS DOUBLE))
