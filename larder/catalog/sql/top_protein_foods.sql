-- uses: named_values
SELECT (row_number() OVER (ORDER BY value DESC NULLS LAST, food_id))::INTEGER AS place,
       food_id, name_zh, value AS protein
FROM named_values WHERE nutrient_name = '粗蛋白'
QUALIFY place <= 10
