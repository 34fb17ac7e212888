-- uses: refresh_gas_log, valid_members, drilldown_map
WITH parts AS (
    SELECT gas_day, component, side, tier,
           CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(value_mcm, 0)
                WHEN agg_mode = 'sign_positive' AND value_mcm > 0 THEN value_mcm
                WHEN agg_mode = 'sign_negative' AND value_mcm < 0 THEN -value_mcm END AS part
    FROM refresh_gas_log JOIN valid_members USING (pubob_id)
    WHERE is_latest AND model_name = 'default' AND part IS NOT NULL
), volumes AS (
    SELECT gas_day, component, side, coalesce(sum(part) FILTER (tier = 0), sum(part)) AS volume
    FROM parts
    GROUP BY ALL
), days AS (
    SELECT gas_day,
           coalesce(sum(volume) FILTER (side = 'supply'), 0) AS supply,
           coalesce(sum(volume) FILTER (side = 'demand'), 0) AS demand,
           count(DISTINCT component) = (SELECT count(DISTINCT component) FROM volumes) AS complete
    FROM volumes
    GROUP BY gas_day
), sites AS (
    SELECT gas_day, count(*) AS flowing
    FROM refresh_gas_log JOIN drilldown_map USING (pubob_id)
    WHERE is_latest AND value_mcm <> 0
    GROUP BY ALL
)
SELECT gas_day, round(supply::DECIMAL(18, 9), 3)::DOUBLE AS total_supply_mcm,
       round(demand::DECIMAL(18, 9), 3)::DOUBLE AS total_demand_mcm,
       round((supply - demand)::DECIMAL(18, 9), 3)::DOUBLE AS balance_mcm,
       CASE WHEN supply - demand > 2 THEN 'surplus'
            WHEN supply - demand < -2 THEN 'deficit'
            ELSE 'balanced' END AS status,
       complete,
       (max(gas_day) OVER () - gas_day)::INT AS days_behind,
       row_number() OVER (ORDER BY complete DESC, gas_day DESC) = 1 AS is_default_day,
       coalesce(flowing, 0) AS drilldown_sites
FROM days LEFT JOIN sites USING (gas_day)
