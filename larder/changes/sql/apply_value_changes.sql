-- uses: stream_value_changes
SELECT code, nutrient_name, value_per_100g, change_id FROM stream_value_changes WHERE NOT deleted
