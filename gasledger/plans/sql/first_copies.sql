-- The first stored row of each revision key.
-- uses: converted_log
SELECT *
FROM converted_log
QUALIFY row_id = min(row_id) OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time)
