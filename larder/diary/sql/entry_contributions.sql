-- uses: usable_entries, macros_per_code
SELECT usable_entries.*, code IS NULL AS unmatched, energy * grams / 100 AS energy,
       protein * grams / 100 AS protein, fat * grams / 100 AS fat,
       carbohydrate * grams / 100 AS carbohydrate, sodium * grams / 100 AS sodium
FROM usable_entries LEFT JOIN macros_per_code ON code = food_code
