-- uses: model_balances, model_breakdowns, daily_balance, component_breakdown
WITH dropped AS (
    SELECT gas_day, list(component ORDER BY component) AS names
    FROM (SELECT gas_day, component FROM model_breakdowns WHERE model_name = 'legacy'
          EXCEPT
          SELECT gas_day, component FROM component_breakdown)
    GROUP BY ALL
)
SELECT gas_day, o.balance_mcm AS old_balance_mcm, n.balance_mcm AS new_balance_mcm,
       round(n.balance_mcm - o.balance_mcm, 6) AS change_mcm,
       o.status AS old_status, n.status AS new_status,
       o.status IS DISTINCT FROM n.status AS status_changed,
       coalesce(names, []) AS dropped_components
FROM (FROM model_balances WHERE model_name = 'legacy') o
FULL JOIN daily_balance n USING (gas_day)
LEFT JOIN dropped USING (gas_day)
