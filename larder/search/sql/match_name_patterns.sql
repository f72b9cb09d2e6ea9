SELECT pattern, request_count, count(id) AS match_count, min(id) AS first_food_id
FROM (
    SELECT term AS pattern, count(*) AS request_count,
           translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM catalog_requests WHERE kind = 'pattern' AND term IS NOT NULL GROUP BY term
)
LEFT JOIN (
    SELECT id, translate(name_zh, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name FROM foods
) ON name LIKE lowered
GROUP BY ALL
