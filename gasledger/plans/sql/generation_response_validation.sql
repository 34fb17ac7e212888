-- uses: generation_bodies, generation_records
WITH faulty AS (
    SELECT DISTINCT response_id, true AS has_bad_record
    FROM generation_records
    WHERE settlement_period IS NULL OR time_texts[1] IS NOT NULL AND times[1] IS NULL
)
SELECT response_id,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'fetch_failed'
            WHEN NOT is_json THEN 'bad_json'
            WHEN coalesce(len(b.records), 0) = 0 THEN 'no_data'
            WHEN has_bad_record THEN 'bad_record'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', len(b.records), 0) AS records
FROM generation_bodies b LEFT JOIN faulty USING (response_id)
