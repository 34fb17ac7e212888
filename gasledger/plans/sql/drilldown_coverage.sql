-- uses: split_breakdown, drilldown_map, current_rows
SELECT b.gas_day, component, side,
       round(volume_mcm, 6) AS component_mcm,
       round(coalesce(sum(mcm), 0), 6) AS sites_mcm,
       round(volume_mcm - coalesce(sum(mcm), 0), 6) AS unexplained_mcm,
       count(*) AS listed_sites,
       count(mcm) AS reporting_sites
FROM split_breakdown b
JOIN (SELECT DISTINCT group_name, pubob_id FROM drilldown_map) m ON group_name = component
LEFT JOIN current_rows c ON c.gas_day = b.gas_day AND c.pubob_id = m.pubob_id
GROUP BY b.gas_day, component, side, volume_mcm
