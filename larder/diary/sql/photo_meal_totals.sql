-- uses: resolve_photo_labels, food_macro_table
SELECT photo_id, count(*) AS items, count(food_id) AS resolved_items, sum(energy * portions) AS energy,
       sum(protein * portions) AS protein, sum(fat * portions) AS fat, sum(carbohydrate * portions) AS carbohydrate
FROM (
    SELECT DISTINCT entry_id, photo_id, regexp_replace(photo_label, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS label,
           if(isfinite(grams) AND grams > 0, grams / 100, NULL) AS portions
    FROM intake_log WHERE photo_id IS NOT NULL
)
LEFT JOIN resolve_photo_labels USING (label)
LEFT JOIN food_macro_table USING (food_id)
GROUP BY photo_id
