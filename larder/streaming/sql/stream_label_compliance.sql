-- uses: verify_package_labels
SELECT maker, date_trunc('week', scanned_at)::DATE AS week_start, count(DISTINCT label_id) AS label_count,
       count(DISTINCT label_id) FILTER (status <> 'unknown') AS checked_labels,
       count(DISTINCT label_id) FILTER (status IN ('over', 'under')) AS failed_labels,
       100::DOUBLE * failed_labels / nullif(checked_labels, 0) AS failed_pct
FROM package_labels LEFT JOIN verify_package_labels USING (label_id)
WHERE scanned_at IS NOT NULL
GROUP BY maker, week_start
