-- uses: folded_search_terms, match_food_terms, scan_short_terms
SELECT request_id,
       CASE WHEN length(term) >= 3 THEN 'long' WHEN term <> '' THEN 'short' ELSE 'blank' END AS route,
       count(food_id) AS hit_count, min(food_id) AS first_food_id
FROM folded_search_terms
LEFT JOIN (
    SELECT term, food_id FROM match_food_terms UNION ALL SELECT term, food_id FROM scan_short_terms
) USING (term)
GROUP BY ALL
