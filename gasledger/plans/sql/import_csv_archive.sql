-- uses: unit_sizes
WITH bodies AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(body, '\r?\n') IF trim(line, ' ') <> ''] AS lines
    FROM archive_files
), cells AS (
    SELECT file_id, line_no,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM bodies)
), headers AS (
    SELECT file_id, [trim(cell, ' ') FOR cell IN cells] AS names FROM cells WHERE line_no = 1
), typed AS (
    SELECT file_id, line_no,
           try_strptime(cells[list_position(names, 'gas_day')],
                        ['%Y-%m-%d', '%Y-%m-%d 00:00:00'])::DATE AS gas_day,
           cells[list_position(names, 'pubob_id')] AS pubob_id,
           try_strptime(cells[list_position(names, 'applicable_at')], '%Y-%m-%d %H:%M:%S')
               AS applicable_at,
           try_strptime(cells[list_position(names, 'generated_time')], '%Y-%m-%d %H:%M:%S')
               AS generated_time,
           try_cast(regexp_extract(cells[list_position(names, 'value_raw')],
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
               AS value_raw,
           cells[list_position(names, 'unit_raw')] AS unit_raw,
           cells[list_position(names, 'quality_indicator')] AS quality_indicator,
           [try_cast(regexp_extract(cells[list_position(names, name)], '^.*T.*(Z|[+-]\d\d:\d\d)$')
                     AS TIMESTAMPTZ)
            FOR name IN ['ingested_at', 'updated_at']] AS stamps
    FROM cells JOIN headers USING (file_id)
    WHERE line_no > 1
      AND list_has_all(names, ['gas_day', 'pubob_id', 'applicable_at', 'generated_time'])
)
SELECT gas_day, pubob_id, applicable_at, generated_time, value_raw, unit_raw,
       value_raw / per_mcm AS value_mcm, quality_indicator,
       stamps[1] AS ingested_at, stamps[2] AS updated_at, file_id
FROM typed t
LEFT JOIN unit_sizes ON unit_key = regexp_replace(lower(unit_raw), '[^a-z0-9]', '', 'g')
WHERE NOT EXISTS (
    FROM gas_revisions r
    WHERE r.pubob_id = t.pubob_id
      AND r.gas_day IS NOT DISTINCT FROM t.gas_day
      AND r.applicable_at IS NOT DISTINCT FROM t.applicable_at
      AND r.generated_time IS NOT DISTINCT FROM t.generated_time)
QUALIFY row_number() OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time
                           ORDER BY file_id, line_no) = 1
