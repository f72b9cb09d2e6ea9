-- uses: amounts_per_code, feed_measurements
SELECT code, nutrient_name,
       CASE WHEN stored.code IS NULL THEN 'added' WHEN fed.code IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       stored.amount AS old_value, fed.amount AS new_value
FROM amounts_per_code stored
FULL JOIN (
    SELECT code, nutrient_name, max(value_per_100g) AS amount
    FROM feed_measurements WHERE code IS NOT NULL GROUP BY ALL
) fed USING (code, nutrient_name)
WHERE stored.code IS NULL OR fed.code IS NULL OR stored.amount IS DISTINCT FROM fed.amount
