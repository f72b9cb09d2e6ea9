-- uses: entry_contributions, valid_changes
SELECT user_id, eaten_on, sum(energy) AS stored_energy,
       sum(if(change_id IS NULL, energy, value_per_100g * grams / 100)) AS energy_as_of,
       count(change_id) AS revised_entries
FROM (
    SELECT * FROM entry_contributions
    LEFT JOIN (SELECT * FROM valid_changes WHERE nutrient_name = '熱量')
        ON code = food_code AND changed_at <= eaten_at
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
)
GROUP BY ALL
