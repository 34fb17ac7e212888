-- uses: gas_feed_scan, active_items, unit_sizes
SELECT gas_day, pubob_id, applicable_at, generated_time, response_id, value_raw,
       native_unit AS unit_raw, value_raw / per_mcm AS value_mcm, quality_indicator,
       fetched_at AS ingested_at
FROM gas_feed_scan
JOIN active_items USING (pubob_id)
JOIN (SELECT response_id, fetched_at FROM gas_responses) USING (response_id)
LEFT JOIN unit_sizes ON unit_key = regexp_replace(lower(native_unit), '[^a-z0-9]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                           ORDER BY response_id, record_no) = 1
