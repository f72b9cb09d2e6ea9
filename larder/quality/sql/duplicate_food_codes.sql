SELECT code, count(*) AS food_count, min(id) AS first_food_id, max(id) AS last_food_id,
       concat_ws(',',
           CASE WHEN count(DISTINCT [name_zh]) > 1 THEN 'name_zh' END,
           CASE WHEN count(DISTINCT [name_en]) > 1 THEN 'name_en' END,
           CASE WHEN count(DISTINCT [category_id]) > 1 THEN 'category_id' END,
           CASE WHEN count(DISTINCT [alias]) > 1 THEN 'alias' END,
           CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
           CASE WHEN count(DISTINCT [if(isfinite(waste_rate), waste_rate, NULL)]) > 1 THEN 'waste_rate' END,
           CASE WHEN count(DISTINCT [if(isfinite(serving_size), serving_size, NULL)]) > 1 THEN 'serving_size' END
       ) AS differing_fields
FROM foods
GROUP BY code HAVING count(*) > 1
