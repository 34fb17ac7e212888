-- uses: active_items, gas_response_validation, refresh_dry_run
-- uses: generation_feed_scan, generation_response_validation
WITH answers AS (
    SELECT pubob_id, bool_or(outcome = 'loaded') AS any_loaded,
           count(*) FILTER (outcome NOT IN ('loaded', 'no_data')) AS failures
    FROM gas_response_validation
    GROUP BY ALL
), records AS (
    SELECT pubob_id, count(*) FILTER (verdict = 'new') AS fresh,
           count(*) FILTER (verdict <> 'new') AS known
    FROM refresh_dry_run
    GROUP BY ALL
), items AS (
    SELECT 'item' AS scope, pubob_id, key_name, frequency,
           CASE WHEN any_loaded THEN 'loaded' WHEN failures > 0 THEN 'failed' ELSE 'no_data' END
               AS outcome,
           coalesce(fresh, 0) AS written, coalesce(known, 0) AS already_known,
           coalesce(failures, 0) AS failed_responses
    FROM active_items LEFT JOIN answers USING (pubob_id) LEFT JOIN records USING (pubob_id)
), readings AS (
    SELECT response_id = min(response_id) OVER (
               PARTITION BY settlement_date, settlement_period, fuel_type)
           AND NOT EXISTS (
               FROM generation_readings h
               WHERE h.settlement_date IS NOT DISTINCT FROM s.settlement_date
                 AND h.settlement_period = s.settlement_period
                 AND h.fuel_type = s.fuel_type) AS is_new
    FROM generation_feed_scan s
    WHERE fuel_type IN ('CCGT', 'OCGT')
)
FROM items
UNION ALL
SELECT 'gas_total', NULL, NULL, NULL, NULL, coalesce(sum(written), 0)::BIGINT,
       coalesce(sum(already_known), 0)::BIGINT, coalesce(sum(failed_responses), 0)::BIGINT
FROM items
UNION ALL
SELECT 'generation', NULL, NULL, NULL, NULL, count(*) FILTER (is_new), count(*) FILTER (NOT is_new),
       (SELECT count(*) FROM generation_response_validation
        WHERE outcome NOT IN ('loaded', 'no_data'))
FROM readings
