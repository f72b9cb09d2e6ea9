-- uses: named_values
SELECT nutrient_id, nutrient_name, unit,
       (row_number() OVER (PARTITION BY nutrient_id ORDER BY max(value) DESC, food_id))::INTEGER AS place,
       food_id, name_zh, max(value) AS value_per_100g
FROM named_values WHERE value IS NOT NULL
GROUP BY nutrient_id, nutrient_name, unit, food_id, name_zh
QUALIFY place <= 5
