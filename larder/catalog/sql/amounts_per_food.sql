-- uses: named_values
SELECT food_id, nutrient_name, max(value) AS amount FROM named_values WHERE value IS NOT NULL GROUP BY ALL
