-- uses: current_rows
WITH days AS (
    SELECT l.pubob_id AS stock_id, s.gas_day, s.mcm - e.mcm AS change,
           coalesce(sum(f.mcm) FILTER (link_kind = 'inflow'), 0) AS inflow,
           coalesce(sum(f.mcm) FILTER (link_kind = 'outflow'), 0) AS outflow
    FROM (SELECT DISTINCT * FROM series_links WHERE link_kind IN ('inflow', 'outflow')) l
    JOIN current_rows s ON s.pubob_id = l.pubob_id
    JOIN current_rows e ON e.pubob_id = l.pubob_id AND e.gas_day = s.gas_day - 1
    LEFT JOIN current_rows f ON f.pubob_id = linked_id AND f.gas_day = s.gas_day
    WHERE s.mcm IS NOT NULL AND e.mcm IS NOT NULL
    GROUP BY ALL
)
SELECT stock_id, gas_day, round(change, 6) AS stock_change_mcm, round(inflow, 6) AS inflow_mcm,
       round(outflow, 6) AS outflow_mcm, round(change - (inflow - outflow), 6) AS unexplained_mcm
FROM days
