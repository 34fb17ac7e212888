SELECT DISTINCT pubob_id AS total_id, linked_id AS member_id
FROM series_links
WHERE link_kind = 'member'
