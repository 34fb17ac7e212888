-- How many of each normalised unit make one mcm.
SELECT unnest(['kwh', 'kwhd']) AS unit_key, 11160000::DOUBLE AS per_mcm
UNION ALL SELECT unnest(['gwh', 'gwhd', 'gwhday']), 11.16
UNION ALL SELECT unnest(['mcm', 'mcmd', 'mscm', 'mscmd']), 1
