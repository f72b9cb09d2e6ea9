-- uses: entry_contributions
SELECT user_id, eaten_on, count(*) FILTER (on_time) AS entries, count(*) FILTER (NOT on_time) AS late_entries,
       sum(energy) FILTER (on_time) AS energy, sum(protein) FILTER (on_time) AS protein,
       sum(fat) FILTER (on_time) AS fat, sum(carbohydrate) FILTER (on_time) AS carbohydrate,
       sum(sodium) FILTER (on_time) AS sodium
FROM (SELECT *, received_at <= eaten_at + INTERVAL 48 HOURS AS on_time FROM entry_contributions)
GROUP BY ALL
