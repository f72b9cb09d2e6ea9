-- uses: food_macro_table
WITH RECURSIVE lines AS (
    SELECT recipe_id, sub_recipe_id, grams,
           if(sub_recipe_id IS NULL, coalesce(energy, 0) * grams / 100, 0) AS energy
    FROM recipe_items
    LEFT JOIN (SELECT name_zh, max(energy) AS energy FROM food_macro_table GROUP BY ALL) ON name_zh = ingredient
    WHERE isfinite(grams) AND grams > 0
), recipes AS (
    SELECT recipe_id, sum(grams) AS total_grams, sum(energy) AS own_energy FROM lines GROUP BY ALL
), reach(origin, target) AS (
    SELECT recipe_id, sub_recipe_id FROM lines WHERE sub_recipe_id IS NOT NULL
    UNION SELECT origin, sub_recipe_id FROM reach JOIN lines ON recipe_id = target WHERE sub_recipe_id IS NOT NULL
), judged AS (
    SELECT recipe_id, total_grams,
           CASE WHEN recipe_id IN (
                    SELECT origin FROM reach WHERE target IN (SELECT origin FROM reach WHERE origin = target)
                ) THEN 'cycle'
                WHEN recipe_id IN (SELECT origin FROM reach ANTI JOIN recipes r ON r.recipe_id = target) THEN 'missing'
                ELSE 'ok' END AS status
    FROM recipes
), paths(origin, target, share, steps) AS (
    SELECT recipe_id, recipe_id, 1::DOUBLE, 0 FROM judged WHERE status = 'ok'
    UNION ALL
    SELECT origin, sub_recipe_id, share * grams / total_grams, steps + 1
    FROM paths JOIN lines ON lines.recipe_id = target JOIN recipes ON recipes.recipe_id = sub_recipe_id
)
SELECT judged.recipe_id, status, max(steps) AS depth, judged.total_grams, sum(share * own_energy) AS energy
FROM judged
LEFT JOIN paths ON origin = judged.recipe_id
LEFT JOIN recipes ON recipes.recipe_id = target
GROUP BY ALL
