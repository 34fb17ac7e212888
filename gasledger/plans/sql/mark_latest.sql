-- uses: current_rows
SELECT row_id, gas_day, pubob_id, applicable_at, generated_time,
       row_id IN (SELECT row_id FROM current_rows) AS is_latest
FROM gas_revisions
