-- uses: power_stations
WITH aliases AS (
    SELECT list_name AS group_name, pubob_id, site_label,
           regexp_replace(coalesce(key_name, pubob_id), '^OUT_', '') AS alias
    FROM site_lists LEFT JOIN gas_catalogue USING (pubob_id)
    WHERE in_drilldown
    UNION ALL
    SELECT 'Power generation', pubob_id, NULL,
           regexp_replace(regexp_replace(key_name, '^nts_energy_offtaken_', ''),
                          '_nts_power_station$', '')
    FROM power_stations
), spaced AS (
    SELECT *, trim(replace(regexp_replace(alias, '([a-z0-9])([A-Z])', '\1 \2', 'g'), '_', ' '), ' ')
           AS words
    FROM aliases
)
SELECT group_name, pubob_id,
       coalesce(site_label, array_to_string([
           CASE WHEN i > 1 AND regexp_matches(words[i - 1], '\pL') THEN lower(words[i])
                ELSE upper(words[i]) END
           FOR i IN generate_series(1, length(words))], ''), '') AS label
FROM spaced
UNION
SELECT 'Residential/commercial', pubob_id, replace(key_name, '_', ' ')
FROM gas_catalogue
WHERE regexp_full_match(key_name, 'N?DM_[A-Z][A-Z]')
