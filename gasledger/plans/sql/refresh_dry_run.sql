-- uses: gas_feed_scan, active_items, first_copies
WITH records AS (
    SELECT *, row_number() OVER copies AS copy_no, first_value(value_raw) OVER copies AS first_value
    FROM gas_feed_scan SEMI JOIN active_items USING (pubob_id)
    WINDOW copies AS (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                      ORDER BY response_id, record_no)
)
SELECT response_id, record_no, r.pubob_id, r.gas_day, r.value_raw,
       CASE WHEN row_id IS NULL AND copy_no = 1 THEN 'new'
            WHEN r.value_raw IS NOT DISTINCT FROM if(row_id IS NULL, first_value, amount)
                THEN 'duplicate'
            ELSE 'conflict' END AS verdict,
       if(row_id IS NULL, first_value, s.value_raw) AS held_value,
       row_id AS stored_row_id
FROM records r
LEFT JOIN first_copies s
       ON r.pubob_id = s.pubob_id
      AND r.gas_day IS NOT DISTINCT FROM s.gas_day
      AND r.applicable_at IS NOT DISTINCT FROM s.applicable_at
      AND r.generated_time IS NOT DISTINCT FROM s.generated_time
