-- uses: usable_entries, macros_per_code
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY mg DESC, food_code))::INTEGER AS place,
       food_code, entries, mg AS sodium, 100 * mg / sum(mg) OVER (PARTITION BY user_id) AS share_pct
FROM (
    SELECT user_id, food_code, count(*) AS entries, round(sodium * sum(grams) / 100, 6) AS mg
    FROM usable_entries JOIN macros_per_code ON code = food_code
    GROUP BY user_id, food_code, sodium
)
WHERE mg > 0
QUALIFY place <= 3
