-- uses: generation_records, generation_response_validation
SELECT response_id, record_no, settlement_date, settlement_period, fuel_type, generation_mw,
       times[1] AS start_time, times[2] AS publish_time,
       (timezone('Europe/London', times[1]) - INTERVAL 6 HOUR)::DATE AS gas_day
FROM generation_records JOIN generation_response_validation USING (response_id)
WHERE outcome = 'loaded'
