-- uses: contributions
SELECT model_name, gas_day, component, side,
       coalesce(sum(mcm) FILTER (tier = 0), sum(mcm)) AS volume_mcm
FROM contributions
GROUP BY ALL
