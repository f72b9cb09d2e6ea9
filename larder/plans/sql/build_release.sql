-- uses: build_categories, build_nutrient_categories, build_foods, build_nutrients, build_food_nutrients
SELECT (SELECT count(*) FROM feed_records) AS total_records,
       (SELECT count(*) FROM build_categories) AS categories,
       (SELECT count(*) FROM build_nutrient_categories) AS nutrient_categories,
       (SELECT count(*) FROM build_foods) AS foods,
       (SELECT count(*) FROM build_nutrients) AS nutrients,
       (SELECT count(*) FROM build_food_nutrients) AS food_nutrients,
       (SELECT count(*) FROM build_nutrients WHERE starts_with(name, '脂肪酸比例')) AS pms_records_processed,
       true AS fts_enabled
