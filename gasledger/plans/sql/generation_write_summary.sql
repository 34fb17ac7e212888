WITH deliveries AS (
    SELECT fetched_at, count(*) FILTER (is_new) AS written, count(*) FILTER (NOT is_new) AS updated,
           count(DISTINCT (settlement_date, settlement_period, fuel_type)) FILTER (is_new)
               AS new_keys
    FROM (SELECT *, fetched_at = min(fetched_at) OVER (
                        PARTITION BY settlement_date, settlement_period, fuel_type) AS is_new
          FROM generation_readings)
    GROUP BY ALL
)
SELECT fetched_at, written, updated,
       (sum(new_keys) OVER (ORDER BY fetched_at))::BIGINT AS stored_rows
FROM deliveries
