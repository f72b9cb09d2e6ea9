SELECT DISTINCT *, eaten_at::DATE AS eaten_on
FROM intake_log
WHERE eaten_at IS NOT NULL AND isfinite(grams) AND grams > 0
