-- uses: entry_contributions
SELECT * FROM (
    SELECT user_id, eaten_on, entry_id, eaten_at,
           sum(sodium) OVER (PARTITION BY user_id, eaten_on ORDER BY eaten_at, entry_id) AS sodium_so_far
    FROM entry_contributions WHERE sodium IS NOT NULL
)
WHERE round(sodium_so_far, 6) > 2000
QUALIFY row_number() OVER (PARTITION BY user_id, eaten_on ORDER BY eaten_at, entry_id) = 1
