-- uses: model_breakdowns
SELECT *, EXISTS (
    FROM gas_revisions r
    WHERE r.gas_day = b.gas_day AND r.ingested_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
) AS rewritten
FROM model_breakdowns b
