-- uses: converted_log
SELECT gas_day, pubob_id, applicable_at, generated_time, row_id, value_raw, unit_raw,
       quality_indicator, ingested_at,
       count(*) OVER same_key AS copies,
       count(DISTINCT [amount]) OVER same_key > 1 AS conflicting
FROM converted_log
WINDOW same_key AS (PARTITION BY gas_day, pubob_id, applicable_at, generated_time)
QUALIFY row_id = min(row_id) OVER same_key
