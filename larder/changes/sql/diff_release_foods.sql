-- uses: build_foods, build_categories
WITH a AS (
    SELECT DISTINCT ON (code) foods.*, name AS category
    FROM foods LEFT JOIN categories ON categories.id = category_id
    WHERE code IS NOT NULL ORDER BY foods.id
), b AS (
    SELECT DISTINCT ON (code) build_foods.*, name AS category
    FROM build_foods LEFT JOIN build_categories ON build_categories.id = category_id
    WHERE code IS NOT NULL ORDER BY build_foods.id
), compared AS (
    SELECT code, a.id AS old_id, b.id AS new_id, concat_ws(',',
        CASE WHEN a.name_zh IS DISTINCT FROM b.name_zh THEN 'name_zh' END,
        CASE WHEN a.name_en IS DISTINCT FROM b.name_en THEN 'name_en' END,
        CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
        CASE WHEN a.alias IS DISTINCT FROM b.alias THEN 'alias' END,
        CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
        CASE WHEN if(isfinite(a.waste_rate), a.waste_rate, NULL) IS DISTINCT FROM b.waste_rate
             THEN 'waste_rate' END,
        CASE WHEN if(isfinite(a.serving_size), a.serving_size, NULL) IS DISTINCT FROM b.serving_size
             THEN 'serving_size' END
    ) AS differing
    FROM a FULL JOIN b USING (code)
)
SELECT code, old_id, new_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS status,
       CASE status WHEN 'changed' THEN differing END AS changed_fields
FROM compared
