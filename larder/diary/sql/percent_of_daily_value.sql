-- uses: daily_intake
SELECT user_id, nutrient, daily_value, count(total) AS known_days, avg(100 * total / daily_value) AS mean_pct,
       max(100 * total / daily_value) AS max_pct, count(*) FILTER (round(total, 6) > daily_value) AS days_over
FROM (
    SELECT user_id, unnest(['energy', 'protein', 'fat', 'carbohydrate', 'sodium']) AS nutrient,
           unnest([2000, 60, 60, 300, 2000])::DOUBLE AS daily_value,
           unnest([energy, protein, fat, carbohydrate, sodium]) AS total
    FROM daily_intake
)
GROUP BY ALL
