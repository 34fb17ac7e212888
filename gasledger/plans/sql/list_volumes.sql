-- Each site list's current figures, with every item taken once.
-- uses: current_rows
SELECT list_name, gas_day, mcm
FROM current_rows JOIN (SELECT DISTINCT list_name, pubob_id FROM site_lists) USING (pubob_id)
