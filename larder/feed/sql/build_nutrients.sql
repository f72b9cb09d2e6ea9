-- uses: clean_feed, build_nutrient_categories, ratio_components
SELECT row_number() OVER (ORDER BY category_id, name, unit) AS id, category_id, name, unit
FROM (
    SELECT DISTINCT (SELECT id FROM build_nutrient_categories g WHERE g.name = nutrient_category) AS category_id,
           coalesce(component, nutrient_name) AS name, CASE WHEN piece IS NULL THEN unit END AS unit, piece
    FROM clean_feed LEFT JOIN ratio_components ON nutrient_name = 'P/M/S'
    WHERE nutrient_name IS NOT NULL
)
