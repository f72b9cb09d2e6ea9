-- uses: valid_changes, amounts_per_code
-- The released value of a pair, which has no time, and the last of its changes at each instant.
SELECT * FROM valid_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY code, nutrient_name, changed_at)
UNION ALL
SELECT code, nutrient_name, NULL, NULL, false, amount FROM amounts_per_code
