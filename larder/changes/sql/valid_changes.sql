SELECT DISTINCT code, nutrient_name, changed_at, change_id, op = 'delete' AS deleted,
       if(op = 'upsert' AND isfinite(value_per_100g), value_per_100g, NULL) AS value_per_100g
FROM value_changes
WHERE op IN ('upsert', 'delete') AND code IS NOT NULL AND nutrient_name IS NOT NULL AND changed_at IS NOT NULL
