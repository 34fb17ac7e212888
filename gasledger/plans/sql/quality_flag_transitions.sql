-- uses: first_copies
WITH steps AS (
    SELECT quality_indicator AS from_flag,
           lead(row_id) OVER figure IS NULL AS is_last,
           lead(quality_indicator) OVER figure AS to_flag,
           amount IS DISTINCT FROM lead(amount) OVER figure
           OR unit_raw IS DISTINCT FROM lead(unit_raw) OVER figure AS differs
    FROM first_copies
    WHERE gas_day IS NOT NULL
    WINDOW figure AS (PARTITION BY gas_day, pubob_id
                      ORDER BY applicable_at NULLS FIRST, generated_time NULLS FIRST)
)
SELECT from_flag, is_last, to_flag, count(*) AS revisions,
       count(*) FILTER (differs AND NOT is_last) AS value_changes,
       count(*) / sum(count(*)) OVER (PARTITION BY from_flag) AS share
FROM steps
GROUP BY from_flag, is_last, to_flag
