-- uses: latest_sheet_lines
SELECT pubob_id,
       coalesce(nullif(trim(curated_name, ' '), ''),
                left(regexp_replace(lower(s.description), '[^a-z0-9]+', '_', 'g'), 80)) AS key_name,
       s.category, s.native_unit, s.description, s.relevant,
       coalesce((SELECT arg_min(r.value_type, rule_no) FROM value_type_rules r
                 WHERE contains(lower(s.category), lower(keyword))), 'flow') AS value_type,
       s.frequency, s.publication_time,
       coalesce(ingested_at, TIMESTAMPTZ '2026-04-15 00:00:00+00') AS ingested_at,
       TIMESTAMPTZ '2026-04-15 00:00:00+00' AS updated_at
FROM latest_sheet_lines s LEFT JOIN gas_catalogue USING (pubob_id)
UNION ALL
FROM gas_catalogue ANTI JOIN latest_sheet_lines USING (pubob_id)
