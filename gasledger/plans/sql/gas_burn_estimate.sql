-- uses: gas_power_days
WITH line AS (
    SELECT regr_slope(gas_mcm, electricity_gwh) AS slope,
           regr_intercept(gas_mcm, electricity_gwh) AS intercept
    FROM gas_power_days
    WHERE is_whole AND gas_mcm > 0
    HAVING count(DISTINCT electricity_gwh) >= 2
)
SELECT gas_day, electricity_gwh, gas_mcm, coalesce(gas_mcm > 0, false) AS trained_on,
       slope, intercept, intercept + slope * electricity_gwh AS estimated_mcm
FROM gas_power_days LEFT JOIN line ON true
WHERE is_whole
