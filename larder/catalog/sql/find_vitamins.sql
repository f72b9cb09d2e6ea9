SELECT (row_number() OVER (ORDER BY name, id))::INTEGER AS place, id AS nutrient_id, name, unit
FROM nutrients WHERE contains(name, '維生素')
