-- uses: recipe_contributions
SELECT recipe_id, nutrient_name, unit,
       round(sum(value::DECIMAL(19, 6) * grams::DECIMAL(19, 6)) * 0.01, 1)::DOUBLE AS total
FROM recipe_contributions
GROUP BY ALL
