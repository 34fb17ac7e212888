-- uses: component_breakdown
WITH gaps AS (
    SELECT gas_day, component, side
    FROM (SELECT DISTINCT gas_day FROM component_breakdown),
         (SELECT DISTINCT component, side FROM component_breakdown)
    EXCEPT
    SELECT gas_day, component, side FROM component_breakdown
)
SELECT g.*, max(b.gas_day) AS last_seen_day, arg_max(b.volume_mcm, b.gas_day) AS last_volume_mcm
FROM gaps g
LEFT JOIN component_breakdown b
       ON b.component = g.component AND b.side = g.side AND b.gas_day < g.gas_day
GROUP BY ALL
