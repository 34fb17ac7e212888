-- uses: active_items
SELECT c.pubob_id IS NOT NULL AS registered, c.category,
       count(DISTINCT coalesce(c.pubob_id, r.pubob_id)) AS item_count,
       count(DISTINCT a.pubob_id) AS active_items,
       count(DISTINCT r.pubob_id) AS items_with_data,
       count(a.pubob_id) FILTER (row_id IS NULL) AS active_without_data,
       count(row_id) AS log_rows, max(gas_day) AS latest_gas_day
FROM gas_catalogue c
LEFT JOIN active_items a ON a.pubob_id = c.pubob_id
FULL JOIN gas_revisions r ON r.pubob_id = c.pubob_id
GROUP BY ALL
