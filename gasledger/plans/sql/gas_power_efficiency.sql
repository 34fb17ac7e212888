-- uses: gas_power_days
SELECT gas_day, gas_mcm, electricity_gwh, half_hours,
       CASE WHEN gas_mcm > 0 AND is_whole THEN electricity_gwh / (gas_mcm * 11.16) END AS efficiency
FROM gas_power_days
