-- uses: macros_per_code
SELECT request_id, pos::INTEGER AS pos, asked.code, known.code IS NOT NULL AS found, known.* EXCLUDE (code)
FROM (
    SELECT request_id, unnest(food_codes) AS code, generate_subscripts(food_codes, 1) AS pos
    FROM catalog_requests WHERE kind = 'compare'
) AS asked
LEFT JOIN macros_per_code known ON known.code = asked.code
