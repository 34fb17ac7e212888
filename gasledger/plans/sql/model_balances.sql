-- uses: model_breakdowns
WITH days AS (
    SELECT model_name, gas_day,
           coalesce(sum(volume_mcm) FILTER (side = 'supply'), 0) AS total_supply,
           coalesce(sum(volume_mcm) FILTER (side = 'demand'), 0) AS total_demand,
           count(DISTINCT component) AS present
    FROM model_breakdowns
    GROUP BY ALL
), models AS (
    SELECT model_name, count(DISTINCT component) AS expected FROM model_breakdowns GROUP BY ALL
)
SELECT model_name, gas_day, total_supply, total_demand,
       total_supply - total_demand AS balance_mcm,
       CASE WHEN balance_mcm > 2 THEN 'surplus'
            WHEN balance_mcm < -2 THEN 'deficit'
            ELSE 'balanced' END AS status,
       present = expected AS complete
FROM days JOIN models USING (model_name)
