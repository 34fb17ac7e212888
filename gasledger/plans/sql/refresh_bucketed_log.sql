-- uses: first_feed_revisions
FROM first_feed_revisions n
WHERE NOT EXISTS (
    FROM gas_revisions o
    WHERE o.pubob_id = n.pubob_id
      AND o.gas_day IS NOT DISTINCT FROM n.gas_day
      AND o.applicable_at IS NOT DISTINCT FROM n.applicable_at
      AND o.generated_time IS NOT DISTINCT FROM n.generated_time)
