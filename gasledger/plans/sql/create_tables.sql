SELECT run_no, table_name,
       if(run_no = 1 AND held IS NULL, 'created', 'already exists') AS status,
       if(table_name = 'gas_log', 'append', 'upsert') AS write_mode,
       coalesce(held, 0) AS row_count
FROM unnest([1, 2]) runs(run_no),
     (SELECT 'catalogue' AS table_name, count(*) AS held FROM gas_catalogue
      UNION ALL SELECT 'gas_log', count(*) FROM gas_revisions
      UNION ALL SELECT unnest(['generation', 'daily_balance', 'component_breakdown']), NULL)
