-- uses: food_macro_table
WITH asked AS (
    SELECT request_id, regexp_replace(term, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS trimmed,
           translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS piece
    FROM catalog_requests WHERE kind = 'lookup'
), named AS (
    SELECT *, translate(name_zh, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM food_macro_table
)
SELECT request_id, food_id, name_zh, count(*) OVER (PARTITION BY request_id) AS match_count, energy, protein, fat
FROM asked JOIN named ON piece <> '' AND contains(name, piece)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY food_id) <= 20
