-- Readings are matched by the bounds of the day, not by their own gas day.
-- uses: current_rows, power_stations, gas_fired_readings
WITH bounds AS (
    SELECT DISTINCT gas_day, timezone('Europe/London', gas_day + TIME '06:00') AS opens,
           timezone('Europe/London', gas_day + 1 + TIME '06:00') AS closes
    FROM current_rows
), days AS (
    SELECT b.*, count(DISTINCT start_time) AS half_hours, sum(generation_mw) / 2 AS gas_fired_mwh
    FROM bounds b LEFT JOIN gas_fired_readings ON start_time >= opens AND start_time < closes
    GROUP BY ALL
)
SELECT gas_day, pubob_id, mcm AS value_mcm, opens AS gas_day_start_utc, closes AS gas_day_end_utc,
       ((epoch(closes) - epoch(opens)) / 3600)::INT AS day_hours, half_hours, gas_fired_mwh
FROM current_rows JOIN power_stations USING (pubob_id) JOIN days USING (gas_day)
