-- Simple case folding is lower() but for a few letters: it folds ς, µ and ſ, and leaves İ alone.
SELECT food_id, field, translate(lower(replace(text, 'İ', chr(1))), 'ςµſ' || chr(1), 'σμsİ') AS text
FROM (SELECT id AS food_id, name_zh, name_en, alias FROM foods) UNPIVOT (text FOR field IN (name_zh, name_en, alias))
