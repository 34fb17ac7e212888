-- uses: day_summary, ranked_breakdown, ranked_drilldown
WITH components AS (
    SELECT gas_day, list(struct_pack(component, side, volume_mcm) ORDER BY volume_rank) AS breakdown
    FROM ranked_breakdown
    GROUP BY ALL
), site_groups AS (
    SELECT gas_day, list(struct_pack(group_name, sites) ORDER BY group_name) AS drilldown
    FROM (SELECT gas_day, group_name,
                 list(struct_pack(label, volume_mcm) ORDER BY site_rank) AS sites
          FROM ranked_drilldown
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT gas_day,
       struct_pack(total_supply_mcm, total_demand_mcm, balance_mcm, status, complete, days_behind)
           AS balance,
       breakdown, coalesce(drilldown, []) AS drilldown
FROM day_summary JOIN components USING (gas_day) LEFT JOIN site_groups USING (gas_day)
