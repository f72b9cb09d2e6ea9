-- uses: named_values
SELECT code, nutrient_name, max(value) AS amount
FROM named_values
WHERE code IS NOT NULL AND nutrient_name IS NOT NULL
GROUP BY ALL
