-- uses: first_copies
SELECT gas_day, pubob_id, (row_number() OVER figure)::INT AS revision_no, row_id, applicable_at,
       mcm AS value_mcm, round(mcm - lag(mcm) OVER figure, 6) AS change_mcm,
       lead(applicable_at) OVER figure AS superseded_at,
       lead(row_id) OVER figure IS NULL AS is_last
FROM first_copies
WHERE gas_day IS NOT NULL
WINDOW figure AS (PARTITION BY gas_day, pubob_id
                  ORDER BY applicable_at NULLS FIRST, generated_time NULLS FIRST)
