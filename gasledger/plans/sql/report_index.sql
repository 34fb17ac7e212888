-- uses: daily_balance
SELECT coalesce(max(gas_day) FILTER (complete), max(gas_day)) AS default_day,
       max(gas_day) AS latest_gas_day,
       list(gas_day ORDER BY gas_day) AS days,
       list(round(balance_mcm::DECIMAL(18, 9), 2)::DOUBLE ORDER BY gas_day) AS trend_balance,
       list(complete ORDER BY gas_day) AS trend_complete
FROM daily_balance
HAVING count(*) > 0
