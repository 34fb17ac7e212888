-- uses: daily_balance
WITH days AS (
    SELECT gas_day, round(total_supply::DECIMAL(18, 9), 3)::DOUBLE AS total_supply_mcm,
           round(total_demand::DECIMAL(18, 9), 3)::DOUBLE AS total_demand_mcm,
           round(balance_mcm::DECIMAL(18, 9), 3)::DOUBLE AS balance_mcm,
           status, complete, (max(gas_day) OVER () - gas_day)::INT AS days_behind
    FROM daily_balance
)
SELECT *,
       CASE WHEN NOT complete THEN 'partial' WHEN days_behind > 0 THEN 'behind' ELSE 'current' END
           AS freshness,
       gas_day::VARCHAR || CASE WHEN complete THEN '' ELSE ' (partial)' END AS day_label,
       CASE WHEN balance_mcm >= 0 THEN '+' ELSE '-' END
       || regexp_replace(
              format('{:,.1f}', round(abs(balance_mcm)::DECIMAL(30, 3), 1)::DOUBLE), '\.0$', '')
       || ' mcm · ' || status AS headline
FROM days
