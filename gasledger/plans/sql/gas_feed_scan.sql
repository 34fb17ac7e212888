-- uses: gas_response_lines, gas_response_validation
SELECT response_id, record_no, times[1]::DATE AS gas_day, pubob_id, times[2] AS applicable_at,
       times[3] AS generated_time, value_raw, quality_indicator
FROM gas_response_lines JOIN gas_response_validation USING (response_id)
WHERE outcome = 'loaded'
