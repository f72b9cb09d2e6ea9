-- uses: food_macro_table
WITH members AS (SELECT id, category_id, protein FROM foods JOIN food_macro_table ON food_id = id),
pairs AS (
    SELECT a.id AS food_id, b.id AS substitute_id, a.protein, b.protein AS substitute_protein,
           round(abs(a.protein - b.protein), 6) AS gap
    FROM members a JOIN members b ON a.category_id = b.category_id AND a.id <> b.id
)
SELECT food_id, (row_number() OVER (PARTITION BY food_id ORDER BY gap, substitute_id))::INTEGER AS place,
       substitute_id, protein, substitute_protein, gap
FROM pairs WHERE gap <= 2
QUALIFY place <= 5
