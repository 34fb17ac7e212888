-- uses: current_readings, generation_feed_scan
WITH incoming AS (
    SELECT *, count(*) OVER same_key AS deliveries
    FROM generation_feed_scan
    WHERE fuel_type IN ('CCGT', 'OCGT')
    WINDOW same_key AS (PARTITION BY settlement_date, settlement_period, fuel_type)
    QUALIFY [response_id, record_no] = max([response_id, record_no]) OVER same_key
)
SELECT i.settlement_date, i.settlement_period, i.fuel_type, deliveries,
       CASE WHEN s.reading_id IS NULL THEN 'insert'
            WHEN i.generation_mw IS DISTINCT FROM s.generation_mw
              OR i.start_time IS DISTINCT FROM s.start_time
              OR i.publish_time IS DISTINCT FROM s.publish_time THEN 'update'
            ELSE 'unchanged' END AS change_kind,
       s.generation_mw AS stored_mw,
       i.generation_mw AS incoming_mw,
       s.publish_time IS NOT NULL
           AND (i.publish_time IS NULL OR i.publish_time < s.publish_time) AS stale
FROM incoming i
LEFT JOIN current_readings s
    ON i.settlement_date IS NOT DISTINCT FROM s.settlement_date
   AND i.settlement_period = s.settlement_period
   AND i.fuel_type = s.fuel_type
