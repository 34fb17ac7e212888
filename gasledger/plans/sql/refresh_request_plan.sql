-- uses: active_items
SELECT 'gas' AS feed, pubob_id, key_name, native_unit, '2026-04-11T00:00:00' AS range_from,
       '2026-04-14T23:59:59' AS range_to, 'N' AS latest_flag
FROM active_items
UNION ALL
SELECT 'generation', NULL, NULL, NULL, '2026-04-11', '2026-04-14', NULL
