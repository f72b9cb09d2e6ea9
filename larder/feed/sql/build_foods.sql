-- uses: clean_feed, build_categories
SELECT row_number() OVER (
           ORDER BY code, name_zh, name_en, category_id, alias, description, waste_rate, serving_size
       ) AS id, *
FROM (
    SELECT DISTINCT code, name_zh, name_en,
           (SELECT id FROM build_categories WHERE name = category) AS category_id,
           alias, description, waste_rate, serving_size
    FROM clean_feed
)
