-- uses: model_breakdowns, model_balances
WITH second_run AS (
    FROM model_breakdowns WHERE model_name = 'default' AND gas_day >= DATE '2026-03-01'
), kept AS (
    FROM second_run
    UNION ALL
    FROM model_breakdowns
    WHERE model_name = 'legacy' AND gas_day NOT IN (SELECT gas_day FROM second_run)
)
SELECT gas_day, component, side, volume_mcm,
       total_supply AS total_supply_mcm, total_demand AS total_demand_mcm, balance_mcm, status,
       CASE WHEN model_name = 'legacy' THEN complete
            ELSE count(DISTINCT component) OVER (PARTITION BY gas_day)
                 = (SELECT count(DISTINCT component) FROM second_run) END AS complete,
       CASE WHEN model_name = 'legacy' THEN TIMESTAMPTZ '2026-04-01 00:00:00+00'
            ELSE TIMESTAMPTZ '2026-04-02 00:00:00+00' END AS ingested_at,
       ingested_at AS updated_at
FROM kept JOIN model_balances USING (model_name, gas_day)
