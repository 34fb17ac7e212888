-- uses: converted_log, valid_members
WITH logged AS (
    SELECT *, ingested_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_new
    FROM converted_log
    WHERE gas_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gas_day, pubob_id, applicable_at, generated_time ORDER BY is_new, row_id) = 1
), figures AS (
    FROM logged
    QUALIFY row_number() OVER (
        PARTITION BY gas_day, pubob_id
        ORDER BY applicable_at DESC NULLS LAST, generated_time DESC NULLS LAST) = 1
), parts AS (
    SELECT gas_day, component, side, tier,
           CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(mcm, 0)
                WHEN agg_mode = 'sign_positive' AND mcm > 0 THEN mcm
                WHEN agg_mode = 'sign_negative' AND mcm < 0 THEN -mcm END AS part
    FROM figures JOIN valid_members USING (pubob_id)
    WHERE model_name = 'default' AND part IS NOT NULL
), volumes AS (
    SELECT gas_day, component, side, coalesce(sum(part) FILTER (tier = 0), sum(part)) AS volume
    FROM parts
    GROUP BY ALL
)
SELECT gas_day,
       coalesce(sum(volume) FILTER (side = 'supply'), 0) AS total_supply_mcm,
       coalesce(sum(volume) FILTER (side = 'demand'), 0) AS total_demand_mcm,
       total_supply_mcm - total_demand_mcm AS balance_mcm,
       CASE WHEN balance_mcm > 2 THEN 'surplus'
            WHEN balance_mcm < -2 THEN 'deficit'
            ELSE 'balanced' END AS status,
       count(DISTINCT component) = (SELECT count(DISTINCT component) FROM volumes) AS complete,
       gas_day IN (SELECT gas_day FROM logged WHERE is_new) AS restated
FROM volumes
GROUP BY gas_day
