-- uses: build_synonyms
WITH RECURSIVE holders AS (
    SELECT id AS food_id, name_zh AS name FROM foods WHERE name_zh <> ''
    UNION SELECT food_id, synonym FROM build_synonyms
), links AS (
    SELECT DISTINCT a.food_id, b.food_id AS other_id FROM holders a JOIN holders b USING (name)
), reached(food_id, origin) AS (
    SELECT id, id FROM foods
    UNION SELECT other_id, origin FROM reached JOIN links USING (food_id) WHERE origin < other_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT food_id, min(origin) AS group_id FROM reached GROUP BY food_id)
