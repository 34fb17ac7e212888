SELECT *
FROM gas_catalogue
WHERE regexp_matches(lower(key_name), '(?s)nts_energy_offtaken.*power_station')
  AND NOT contains(lower(key_name), 'meter')
