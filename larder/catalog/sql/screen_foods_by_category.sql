-- uses: screen_matches
SELECT request_id, category_id, name AS category, count(*) AS match_count,
       first(food_id ORDER BY amount DESC, food_id) AS best_food_id, max(amount) AS best_amount
FROM screen_matches JOIN foods ON foods.id = food_id JOIN categories ON categories.id = category_id
GROUP BY ALL
