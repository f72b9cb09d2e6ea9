-- uses: nearest_food_names
SELECT label, food_id, name_zh, distance
FROM (SELECT DISTINCT regexp_replace(photo_label, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS label FROM intake_log)
LEFT JOIN nearest_food_names ON query = label
WHERE label <> ''
