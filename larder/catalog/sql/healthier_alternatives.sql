-- uses: food_macro_table
WITH members AS (
    SELECT id, category_id, protein, fat FROM foods JOIN food_macro_table ON food_id = id
    WHERE protein >= 0 AND fat >= 0
)
SELECT a.id AS food_id, (row_number() OVER (PARTITION BY a.id ORDER BY b.fat, b.id))::INTEGER AS place,
       b.id AS alternative_id, b.protein AS alternative_protein, b.fat AS alternative_fat,
       a.fat - b.fat AS fat_saved
FROM members a JOIN members b USING (category_id)
WHERE b.fat < a.fat AND round(abs(a.protein - b.protein), 6) <= 2
QUALIFY place <= 3
