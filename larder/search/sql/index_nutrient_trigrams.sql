SELECT id AS nutrient_id, pos::INTEGER AS pos, substr(translate(lower(replace(name, 'İ', chr(1))), 'ςµſ' || chr(1), 'σμsİ'), pos, 3) AS gram
FROM (SELECT *, unnest(range(1, length(name) - 1)) AS pos FROM nutrients)
