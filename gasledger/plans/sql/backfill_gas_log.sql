-- reads: backfill_responses as gas_responses
-- uses: backfill_request_plan, gas_feed_scan, unit_sizes
WITH added AS (
    SELECT record.*, native_unit, fetched_at
    FROM gas_feed_scan AS record
    JOIN gas_responses AS response USING (response_id, pubob_id)
    JOIN backfill_request_plan AS request USING (pubob_id)
    JOIN gas_catalogue USING (pubob_id)
    WHERE gas_day BETWEEN request.date_from AND request.date_to
      AND gas_day BETWEEN response.date_from AND response.date_to
    QUALIFY row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                               ORDER BY response_id, record_no) = 1
)
SELECT gas_day, pubob_id, applicable_at, generated_time, value_raw, native_unit AS unit_raw,
       value_raw / per_mcm AS value_mcm, quality_indicator,
       row_number() OVER (
           PARTITION BY gas_day, pubob_id
           ORDER BY applicable_at DESC NULLS LAST, generated_time DESC NULLS LAST) = 1 AS is_latest,
       fetched_at AS ingested_at, fetched_at AS updated_at, response_id
FROM added
LEFT JOIN unit_sizes ON unit_key = regexp_replace(lower(native_unit), '[^a-z0-9]', '', 'g')
