-- uses: folded_food_texts
SELECT food_id, field, pos::INTEGER AS pos, substr(text, pos, 3) AS gram
FROM (SELECT *, unnest(range(1, length(text) - 1)) AS pos FROM folded_food_texts)
