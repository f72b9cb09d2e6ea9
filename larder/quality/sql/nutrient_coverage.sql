WITH counts AS (
    SELECT id AS nutrient_id, name, unit, count(DISTINCT food_id) AS measured_foods,
           count(DISTINCT food_id) FILTER (value_per_100g < 0) AS negative_foods
    FROM nutrients
    LEFT JOIN (
        SELECT * FROM food_nutrients SEMI JOIN foods ON id = food_id WHERE isfinite(value_per_100g)
    ) AS facts ON facts.nutrient_id = id
    GROUP BY ALL
)
SELECT counts.*, coalesce(100::DOUBLE * (total - measured_foods) / nullif(total, 0), 0) AS missing_pct,
       missing_pct < 10 AS well_covered
FROM counts, (SELECT count(*) AS total FROM foods)
