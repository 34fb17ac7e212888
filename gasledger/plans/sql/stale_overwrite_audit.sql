-- uses: current_readings
WITH newest AS (
    FROM generation_readings
    WHERE publish_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY settlement_date, settlement_period, fuel_type
                               ORDER BY publish_time DESC, reading_id DESC) = 1
)
SELECT s.settlement_date, s.settlement_period, s.fuel_type,
       s.publish_time AS stored_publish_time, s.generation_mw AS stored_mw,
       n.publish_time AS newest_publish_time, n.generation_mw AS newest_mw
FROM current_readings s
JOIN newest n
  ON s.settlement_date IS NOT DISTINCT FROM n.settlement_date
 AND s.settlement_period = n.settlement_period
 AND s.fuel_type IS NOT DISTINCT FROM n.fuel_type
WHERE s.publish_time IS NULL OR s.publish_time < n.publish_time
