WITH known AS (SELECT food_id, nutrient_id, value_per_100g FROM food_nutrients WHERE isfinite(value_per_100g)),
quartiles AS (
    SELECT nutrient_id, quantile_cont(value_per_100g, 0.25) AS q1, quantile_cont(value_per_100g, 0.75) AS q3
    FROM known GROUP BY nutrient_id
)
SELECT known.*, round(q1 - 3 * (q3 - q1), 6) AS low_fence, round(q3 + 3 * (q3 - q1), 6) AS high_fence
FROM known JOIN quartiles USING (nutrient_id)
WHERE value_per_100g < low_fence OR value_per_100g > high_fence
