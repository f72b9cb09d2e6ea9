-- uses: entry_contributions
WITH paused AS (
    SELECT *, eaten_at > lag(eaten_at) OVER (PARTITION BY user_id ORDER BY eaten_at) + INTERVAL 30 MINUTES AS pause
    FROM entry_contributions
)
SELECT user_id, min(eaten_at) AS started_at, max(eaten_at) AS ended_at, count(*) AS entries,
       sum(grams) AS grams, sum(energy) AS energy
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY eaten_at) AS meal FROM paused)
GROUP BY user_id, meal
