-- The best food for each photo label and ingredient that has one.
-- DuckDB's levenshtein counts bytes. So each character becomes one byte first: the place where the query
-- first has it, or 0 if the query lacks it. That holds for queries of up to 126 characters.
WITH asked AS (
    SELECT DISTINCT regexp_replace(text, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS query
    FROM (SELECT photo_label AS text FROM intake_log UNION SELECT ingredient FROM recipe_items)
), candidates AS (
    SELECT query, id AS food_id, name_zh, levenshtein(
               array_to_string([chr(1 + instr(query, letter)::INTEGER) FOR letter IN string_split(query, '')], ''),
               array_to_string([chr(1 + instr(query, letter)::INTEGER) FOR letter IN string_split(name_zh, '')], '')
           )::INTEGER AS distance
    FROM asked JOIN foods ON abs(length(query) - length(name_zh)) <= 2 AND name_zh <> ''
    WHERE contains(name_zh, query[1]) OR contains(name_zh, query[2]) OR contains(name_zh, query[3])
)
SELECT * FROM candidates
WHERE distance <= 2 AND 2 * distance < length(query)
QUALIFY row_number() OVER (PARTITION BY query ORDER BY distance, food_id) = 1
