-- uses: dated_readings, generation_feed_scan
WITH arrivals AS (
    SELECT * EXCLUDE (reading_id), [1, reading_id, 0] AS turn FROM dated_readings
    UNION ALL BY NAME
    SELECT s.*, fetched_at, [2, response_id, record_no] AS turn
    FROM generation_feed_scan s JOIN generation_responses USING (response_id)
)
SELECT settlement_date, settlement_period, fuel_type, generation_mw, start_time, publish_time,
       gas_day, arg_min(fetched_at, turn) OVER same_key AS ingested_at, fetched_at AS updated_at
FROM arrivals
WHERE fuel_type IN ('CCGT', 'OCGT')
WINDOW same_key AS (PARTITION BY settlement_date, settlement_period, fuel_type)
QUALIFY turn = max(turn) OVER same_key
