SELECT sheet_row, nullif(COLUMNS(['pubob_id', 'description', 'category', 'native_unit', 'frequency',
                                  'publication_time']), ''),
       relevant, nullif(curated_name, '') AS curated_name
FROM catalogue_sheet
