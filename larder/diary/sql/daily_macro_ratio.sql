-- uses: daily_intake
SELECT user_id, eaten_on, macro_kcal, 400 * protein / whole AS protein_pct, 900 * fat / whole AS fat_pct,
       400 * carbohydrate / whole AS carbohydrate_pct
FROM (
    SELECT *, 4 * protein + 9 * fat + 4 * carbohydrate AS macro_kcal,
           if(protein >= 0 AND fat >= 0 AND carbohydrate >= 0, nullif(macro_kcal, 0), NULL) AS whole
    FROM daily_intake
)
