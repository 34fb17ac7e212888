-- uses: converted_log, current_rows
SELECT gas_day, pubob_id, k.row_id AS then_row_id, k.mcm AS then_mcm,
       c.row_id AS now_row_id, c.mcm AS now_mcm, k.row_id <> c.row_id AS superseded
FROM converted_log k JOIN current_rows c USING (gas_day, pubob_id)
WHERE k.ingested_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY gas_day, pubob_id
    ORDER BY k.applicable_at DESC NULLS LAST, k.generated_time DESC NULLS LAST, k.row_id DESC) = 1
