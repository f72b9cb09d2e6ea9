-- uses: feed_measurements, build_foods, build_nutrients
SELECT build_foods.id AS food_id, build_nutrients.id AS nutrient_id, value_per_100g, sample_count, std_deviation
FROM feed_measurements
JOIN build_foods USING (code)
JOIN build_nutrients ON name = nutrient_name
