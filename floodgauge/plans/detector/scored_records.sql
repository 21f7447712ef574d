-- The collector's scorable records with all their columns, weights and the verdict.
-- uses: featured_records
SELECT *, {fixed_scoring}
FROM featured_records
