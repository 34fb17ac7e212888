-- uses: current_readings
WITH fuels AS (
    SELECT gas_day, fuel_type, count(*) AS readings, sum(generation_mw) / 2 AS energy_mwh,
           max(generation_mw) AS peak_mw,
           first(start_time ORDER BY generation_mw DESC, start_time) AS peak_time
    FROM current_readings
    WHERE start_time IS NOT NULL AND isfinite(generation_mw)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN energy_mwh > 0
            THEN energy_mwh / sum(greatest(energy_mwh, 0)) OVER (PARTITION BY gas_day) END AS share
FROM fuels
