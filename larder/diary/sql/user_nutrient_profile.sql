-- uses: usable_entries, amounts_per_code
SELECT user_id, nutrient_name, sum(amount * grams / 100) AS total, total / dates AS per_day,
       100 * sum(grams) / all_grams AS covered_pct
FROM usable_entries
JOIN amounts_per_code ON code = food_code AND amount IS NOT NULL
JOIN (
    SELECT user_id, count(DISTINCT eaten_on) AS dates, sum(grams) AS all_grams FROM usable_entries GROUP BY ALL
) USING (user_id)
GROUP BY user_id, nutrient_name, dates, all_grams
