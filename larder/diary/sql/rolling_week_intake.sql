-- uses: daily_intake
WITH over_limit AS (
    SELECT user_id, eaten_on, eaten_on - (row_number() OVER (PARTITION BY user_id ORDER BY eaten_on))::INTEGER AS run
    FROM daily_intake WHERE round(sodium, 6) > 2000
), streaks AS (
    SELECT user_id, eaten_on, row_number() OVER (PARTITION BY user_id, run ORDER BY eaten_on) AS streak
    FROM over_limit
)
SELECT today.user_id, today.eaten_on, count(*) AS logged_days, avg(week.energy) AS mean_energy,
       avg(week.sodium) AS mean_sodium, coalesce(streak, 0) AS sodium_streak
FROM daily_intake today
LEFT JOIN streaks USING (user_id, eaten_on)
JOIN daily_intake week ON week.user_id = today.user_id AND today.eaten_on - week.eaten_on BETWEEN 0 AND 6
GROUP BY ALL
