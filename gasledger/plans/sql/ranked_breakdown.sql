-- uses: split_breakdown
SELECT gas_day, component, side, round(s.volume_mcm::DECIMAL(18, 9), 3)::DOUBLE AS volume_mcm,
       row_number() OVER (PARTITION BY gas_day ORDER BY s.volume_mcm DESC, component, side)::INT
           AS volume_rank,
       row_number() OVER (
           PARTITION BY gas_day
           ORDER BY side = 'supply' DESC, s.volume_mcm DESC, component, side)::INT AS display_rank
FROM split_breakdown s
