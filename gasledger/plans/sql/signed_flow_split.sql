-- uses: list_volumes
SELECT list_name, gas_day,
       round(sum(mcm) FILTER (mcm > 0), 6) AS positive_mcm,
       round(-sum(mcm) FILTER (mcm < 0), 6) AS negative_mcm,
       round(coalesce(sum(mcm), 0), 6) AS net_mcm
FROM list_volumes
GROUP BY ALL
