-- uses: folded_search_terms, folded_food_texts
SELECT term, food_id, arg_min(field, list_position(['name_zh', 'name_en', 'alias'], field)) AS first_field
FROM (SELECT DISTINCT term FROM folded_search_terms WHERE length(term) >= 3)
JOIN folded_food_texts ON contains(text, term)
GROUP BY ALL
