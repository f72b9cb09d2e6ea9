-- uses: clean_feed
WITH texts AS (
    SELECT code, action, field, translate(lower(replace(text, 'İ', chr(1))), 'ςµſ' || chr(1), 'σμsİ') AS text
    FROM (
        SELECT code, 'remove' AS action, name_zh, name_en, alias FROM foods
        UNION SELECT code, 'add', name_zh, name_en, alias FROM clean_feed
    ) UNPIVOT (text FOR field IN (name_zh, name_en, alias))
    WHERE code IS NOT NULL
)
SELECT code, field, pos::INTEGER AS pos, substr(text, pos, 3) AS gram, min(action) AS action
FROM (SELECT *, unnest(range(1, length(text) - 1)) AS pos FROM texts) AS entries
GROUP BY ALL HAVING count(DISTINCT entries.action) = 1
