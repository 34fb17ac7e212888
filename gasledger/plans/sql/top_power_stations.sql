-- uses: current_rows, power_stations
WITH burned AS (
    SELECT date_trunc('month', gas_day)::DATE AS month_start, pubob_id, key_name,
           round(sum(mcm), 6) AS volume_mcm, count(*) FILTER (mcm > 0) AS running_days
    FROM current_rows JOIN power_stations USING (pubob_id)
    GROUP BY ALL
    HAVING volume_mcm > 0
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY volume_mcm DESC, pubob_id)::INT
           AS station_rank,
       pubob_id, key_name, volume_mcm, running_days,
       volume_mcm / sum(volume_mcm) OVER (PARTITION BY month_start) AS share
FROM burned
QUALIFY station_rank <= 15
