-- uses: dated_readings
FROM dated_readings
QUALIFY reading_id = max(reading_id) OVER (
    PARTITION BY settlement_date, settlement_period, fuel_type)
