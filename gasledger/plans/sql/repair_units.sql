-- uses: converted_log
SELECT * EXCLUDE (unit_key, amount, mcm) REPLACE (mcm AS value_mcm) FROM converted_log
