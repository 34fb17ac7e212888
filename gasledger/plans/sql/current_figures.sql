-- uses: current_rows
SELECT gas_day, pubob_id, row_id, value_raw, unit_raw, mcm AS value_mcm, applicable_at,
       key_name, category
FROM current_rows LEFT JOIN gas_catalogue USING (pubob_id)
