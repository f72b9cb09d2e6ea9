-- uses: amounts_per_code
SELECT label_id, pos::INTEGER AS pos, line.nutrient_name,
       CASE WHEN isfinite(line.amount) AND isfinite(serving_grams) AND serving_grams > 0
            THEN line.amount * 100 / serving_grams END AS declared_per_100g,
       stored.amount AS stored_per_100g,
       CASE WHEN declared_per_100g IS NULL OR stored_per_100g IS NULL THEN 'unknown'
            WHEN round(abs(declared_per_100g - stored_per_100g) - 0.2 * abs(stored_per_100g), 6) <= 0 THEN 'ok'
            WHEN declared_per_100g > stored_per_100g THEN 'over'
            ELSE 'under' END AS status
FROM (SELECT *, unnest(declared) AS line, generate_subscripts(declared, 1) AS pos FROM package_labels)
LEFT JOIN amounts_per_code stored ON stored.code = food_code AND stored.nutrient_name = line.nutrient_name
