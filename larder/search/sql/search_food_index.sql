SELECT id AS food_id, name_zh, name_en, alias
FROM foods
WHERE contains(name_zh, '雞腿排') OR contains(name_en, '雞腿排') OR contains(alias, '雞腿排')
