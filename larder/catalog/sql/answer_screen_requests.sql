-- uses: screen_matches
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY amount DESC, food_id))::INTEGER AS place,
       food_id, amount, count(*) OVER (PARTITION BY request_id) AS match_count
FROM screen_matches
QUALIFY place <= 10
