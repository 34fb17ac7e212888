-- The newest row of each figure.
-- uses: converted_log
SELECT *
FROM converted_log
WHERE gas_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gas_day, pubob_id
    ORDER BY applicable_at DESC NULLS LAST, generated_time DESC NULLS LAST, row_id DESC) = 1
