-- uses: matching_series_pairs
WITH RECURSIVE matches AS (
    SELECT id_a AS pubob_id, id_b AS other FROM matching_series_pairs
    UNION ALL
    SELECT id_b, id_a FROM matching_series_pairs
), reached AS (
    FROM matches
    UNION
    SELECT r.pubob_id, m.other FROM reached r JOIN matches m ON m.pubob_id = r.other
)
SELECT pubob_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM matches m WHERE m.pubob_id = r.pubob_id) AS direct_matches
FROM reached r
GROUP BY pubob_id
