-- uses: latest_sheet_lines, pulled_categories
WITH compared AS (
    SELECT s.pubob_id, c.pubob_id IS NULL AS is_new,
           [name FOR name IN [
                if(s.category IS DISTINCT FROM c.category, 'category', NULL),
                if(s.description IS DISTINCT FROM c.description, 'description', NULL),
                if(s.frequency IS DISTINCT FROM c.frequency, 'frequency', NULL),
                if(s.native_unit IS DISTINCT FROM c.native_unit, 'native_unit', NULL),
                if(s.publication_time IS DISTINCT FROM c.publication_time,
                   'publication_time', NULL),
                if(s.relevant IS DISTINCT FROM c.relevant, 'relevant', NULL)]
            IF name IS NOT NULL AND c.pubob_id IS NOT NULL] AS changed_fields,
           coalesce(c.relevant AND c.category IN (FROM pulled_categories), false) AS was_active,
           coalesce(s.relevant AND s.category IN (FROM pulled_categories), false) AS is_active
    FROM latest_sheet_lines s LEFT JOIN gas_catalogue c ON s.pubob_id = c.pubob_id
)
SELECT pubob_id,
       CASE WHEN is_new THEN 'insert' WHEN changed_fields <> [] THEN 'update' ELSE 'unchanged' END
           AS change_kind,
       changed_fields, was_active, is_active
FROM compared
