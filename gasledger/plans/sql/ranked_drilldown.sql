-- Rounding goes through a decimal so that a tie such as 0.00015 always rounds away from zero.
-- uses: current_rows, drilldown_map
SELECT gas_day, group_name, pubob_id, label,
       round(mcm::VARCHAR::DECIMAL(38, 20), 4)::DECIMAL(18, 4)::DOUBLE AS volume_mcm,
       row_number() OVER (
           PARTITION BY gas_day, group_name ORDER BY volume_mcm DESC, label, pubob_id)::INT
           AS site_rank
FROM current_rows JOIN drilldown_map USING (pubob_id)
WHERE mcm <> 0
