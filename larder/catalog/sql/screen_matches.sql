-- uses: amounts_per_food
-- Every food that passes a requested screen, with its amount of the first bound's nutrient.
WITH limits AS (
    SELECT request_id, len(bounds) AS needed, unnest(bounds) AS bound, generate_subscripts(bounds, 1) AS pos
    FROM catalog_requests WHERE kind = 'screen'
)
SELECT request_id, food_id, arg_min(amount, pos) AS amount
FROM limits JOIN amounts_per_food ON nutrient_name = bound.nutrient_name
WHERE (isfinite(bound.above) IS NOT TRUE OR amount > bound.above)
  AND (isfinite(bound.below) IS NOT TRUE OR amount < bound.below)
GROUP BY request_id, food_id, needed HAVING count(*) = needed
