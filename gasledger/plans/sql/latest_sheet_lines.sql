-- The last line of the item list for each trimmed id.
SELECT * REPLACE (trim(pubob_id, ' ') AS pubob_id)
FROM catalogue_sheet
WHERE trim(pubob_id, ' ') <> ''
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY trim(pubob_id, ' '))
