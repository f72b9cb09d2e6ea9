-- uses: recipe_contributions
SELECT recipe_id, nutrient_name, unit, sum(value * grams / 100 * (1 - waste / 100)) AS total
FROM recipe_contributions
GROUP BY ALL
