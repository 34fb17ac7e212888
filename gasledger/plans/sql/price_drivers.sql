-- uses: current_rows, component_breakdown, daily_balance
WITH drivers AS (
    SELECT gas_day, component AS driver, side, volume_mcm AS exact_mcm
    FROM component_breakdown JOIN daily_balance USING (gas_day)
    WHERE complete
    UNION ALL
    SELECT gas_day, 'balance', NULL, balance_mcm FROM daily_balance WHERE complete
), paired AS (
    SELECT pubob_id AS price_id, driver, side, (p.gas_day - d.gas_day)::INT AS lag_days,
           amount AS price, round(exact_mcm::DECIMAL(38, 9), 6) AS volume
    FROM current_rows p JOIN drivers d ON p.gas_day - d.gas_day BETWEEN 0 AND 7
    WHERE amount IS NOT NULL
      AND pubob_id IN (SELECT pubob_id FROM gas_catalogue WHERE category = 'Price')
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY price_id, driver, side, lag_days ORDER BY price) AS x,
           row_number() OVER (PARTITION BY price_id, driver, side, lag_days ORDER BY volume) AS y
    FROM paired
), ranked AS (
    SELECT price_id, driver, side, lag_days,
           avg(x) OVER (PARTITION BY price_id, driver, side, lag_days, price) AS x,
           avg(y) OVER (PARTITION BY price_id, driver, side, lag_days, volume) AS y
    FROM numbered
)
SELECT price_id, driver, side, lag_days, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END
           AS rank_correlation
FROM ranked
GROUP BY ALL
