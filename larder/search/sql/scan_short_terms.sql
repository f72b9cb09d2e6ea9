-- uses: folded_search_terms
SELECT term, id AS food_id, name_zh
FROM (SELECT DISTINCT term FROM folded_search_terms WHERE length(term) IN (1, 2))
JOIN foods ON contains(translate(name_zh, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), term)
