-- uses: converted_log
SELECT pubob_id, unit_key AS stored_unit,
       regexp_replace(lower(coalesce(native_unit, '')), '[^a-z0-9]', '', 'g') AS catalogue_unit,
       count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY pubob_id))::BIGINT AS item_rows,
       min(r.ingested_at) AS first_ingested_at, max(r.ingested_at) AS last_ingested_at
FROM converted_log r JOIN gas_catalogue USING (pubob_id)
GROUP BY pubob_id, unit_key, native_unit
QUALIFY stored_unit <> catalogue_unit
