-- uses: build_synonyms
WITH used AS (
    SELECT ingredient, nullif(regexp_replace(ingredient, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS name,
           count(*) AS line_count, count(DISTINCT recipe_id) AS recipe_count
    FROM recipe_items WHERE ingredient IS NOT NULL GROUP BY ingredient
), candidates AS (
    SELECT name_zh AS name, 'name' AS kind, id FROM foods
    UNION ALL
    SELECT synonym, 'synonym', food_id FROM build_synonyms ANTI JOIN foods ON foods.name_zh = synonym
)
SELECT ingredient, coalesce(kind, 'none') AS matched_by, min(id) AS food_id, count(id) AS candidate_count,
       line_count, recipe_count
FROM used LEFT JOIN candidates USING (name)
GROUP BY ALL
