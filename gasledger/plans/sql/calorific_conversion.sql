-- uses: current_rows
WITH figures AS (
    SELECT pubob_id, linked_id, gas_day, mcm, unit_key
    FROM current_rows
    JOIN (SELECT DISTINCT * FROM series_links WHERE link_kind = 'calorific') USING (pubob_id)
    WHERE mcm IS NOT NULL
)
SELECT f.pubob_id, linked_id AS calorific_id, f.gas_day, f.mcm AS fixed_mcm,
       h.gas_day AS calorific_day, h.amount AS calorific_value,
       if(h.amount IS NULL OR f.unit_key IN ('mcm', 'mcmd', 'mscm', 'mscmd'),
          f.mcm, f.mcm * 11.16 * 3.6 / h.amount) AS measured_mcm
FROM figures f
ASOF LEFT JOIN (FROM current_rows WHERE amount > 0) h
            ON h.pubob_id = linked_id AND f.gas_day >= h.gas_day
