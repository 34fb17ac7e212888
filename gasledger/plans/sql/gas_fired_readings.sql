-- uses: current_readings
FROM current_readings
WHERE fuel_type IN ('CCGT', 'OCGT') AND start_time IS NOT NULL AND isfinite(generation_mw)
