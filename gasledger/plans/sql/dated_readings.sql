-- Every delivered reading with the gas day of its start.
SELECT *, (timezone('Europe/London', start_time) - INTERVAL 6 HOUR)::DATE AS gas_day
FROM generation_readings
