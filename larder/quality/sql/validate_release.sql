-- uses: list_orphans, duplicate_food_codes, food_macro_table, ratio_components
WITH observations(check_name, observed) AS (
    SELECT 'food_count', count(*)::DOUBLE FROM foods
    UNION ALL SELECT 'category_count', count(*) FROM categories
    UNION ALL SELECT 'nutrient_category_count', count(*) FROM nutrient_categories
    UNION ALL SELECT 'nutrient_count', count(*) FROM nutrients
    UNION ALL SELECT 'orphan_foods', sum(row_count) FROM list_orphans WHERE table_name = 'foods'
    UNION ALL SELECT 'orphan_nutrients', sum(row_count) FROM list_orphans WHERE table_name = 'nutrients'
    UNION ALL SELECT 'orphan_fact_foods', sum(row_count) FROM list_orphans WHERE column_name = 'food_id'
    UNION ALL SELECT 'orphan_fact_nutrients', sum(row_count) FROM list_orphans WHERE column_name = 'nutrient_id'
    UNION ALL SELECT 'missing_ratio_nutrients', count(*) FROM ratio_components ANTI JOIN nutrients ON name = component
    UNION ALL SELECT 'negative_values', count(*) FROM food_nutrients
              WHERE isfinite(value_per_100g) AND value_per_100g < 0
    UNION ALL SELECT 'duplicate_codes', count(*) FROM duplicate_food_codes
    UNION ALL SELECT 'missing_energy_pct', avg(CASE WHEN energy IS NULL THEN 100 ELSE 0 END) FROM food_macro_table
    UNION ALL SELECT 'vitamin_hits', count(*) FROM nutrients WHERE contains(name, '維生素')
), checks AS (
    SELECT check_name, coalesce(observed, 0) AS seen,
           CASE check_name
               WHEN 'food_count' THEN seen > 2000
               WHEN 'category_count' THEN seen = 18
               WHEN 'nutrient_category_count' THEN seen = 11
               WHEN 'nutrient_count' THEN seen > 100
               WHEN 'missing_energy_pct' THEN seen < 10
               WHEN 'vitamin_hits' THEN true
               ELSE seen = 0
           END AS passed
    FROM observations
)
SELECT check_name, seen AS observed, passed FROM checks
UNION ALL SELECT 'verdict', count(*) FILTER (NOT passed), bool_and(passed) FROM checks
