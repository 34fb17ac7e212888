-- Every row of the log with its normalised unit, its finite value and its mcm.
-- uses: unit_sizes
SELECT r.*, r.amount / per_mcm AS mcm
FROM (
    SELECT *,
           regexp_replace(lower(coalesce(unit_raw, '')), '[^a-z0-9]', '', 'g') AS unit_key,
           CASE WHEN isfinite(value_raw) THEN value_raw END AS amount
    FROM gas_revisions
) r
LEFT JOIN unit_sizes USING (unit_key)
