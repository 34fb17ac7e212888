-- uses: model_balances, list_volumes
SELECT model_name, gas_day, balance_mcm,
       sum(mcm) FILTER (list_name = 'Opening linepack') AS opening_mcm,
       sum(mcm) FILTER (list_name = 'Closing linepack') AS closing_mcm,
       round(balance_mcm - (closing_mcm - opening_mcm), 6) AS unexplained_mcm,
       CASE WHEN unexplained_mcm IS NULL OR NOT complete THEN 'unknown'
            WHEN abs(unexplained_mcm) <= 5 THEN 'consistent'
            ELSE 'inconsistent' END AS verdict
FROM model_balances LEFT JOIN list_volumes USING (gas_day)
WHERE model_name IN ('default', 'legacy')
GROUP BY model_name, gas_day, balance_mcm, complete
