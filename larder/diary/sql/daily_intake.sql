-- uses: entry_contributions
SELECT user_id, eaten_on, count(*) AS entries, count(*) FILTER (unmatched) AS unmatched_entries,
       sum(energy) AS energy, sum(protein) AS protein, sum(fat) AS fat,
       sum(carbohydrate) AS carbohydrate, sum(sodium) AS sodium
FROM entry_contributions
GROUP BY ALL
