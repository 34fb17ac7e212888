-- A breadth-first search: each step adds only the pairs that no earlier step reached.
-- uses: member_links
WITH RECURSIVE reached(total_id, member_id, depth) USING KEY (total_id, member_id) AS (
    SELECT total_id, member_id, 1 FROM member_links
    UNION ALL
    SELECT DISTINCT r.total_id, l.member_id, r.depth + 1
    FROM reached r JOIN member_links l ON l.total_id = r.member_id
    WHERE NOT EXISTS (
        FROM recurring.reached k WHERE k.total_id = r.total_id AND k.member_id = l.member_id)
)
SELECT *, member_id NOT IN (SELECT total_id FROM member_links) AS is_leaf FROM reached
