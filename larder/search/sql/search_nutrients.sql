-- uses: folded_search_terms
SELECT request_id, id AS nutrient_id, name, unit
FROM folded_search_terms
JOIN nutrients ON term <> '' AND contains(
    CASE WHEN length(term) >= 3 THEN translate(lower(replace(name, 'İ', chr(1))), 'ςµſ' || chr(1), 'σμsİ')
         ELSE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END,
    term
)
