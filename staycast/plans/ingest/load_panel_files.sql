-- The status of every CSV line below a header, and the values of the sound ones.
WITH lines AS (
  SELECT line_id, file_name, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
         if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
  FROM export_lines
), split AS (
  SELECT *, if(regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1)],
               NULL) AS fields
  FROM lines
), headers AS (
  SELECT file_name,
         [translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          FOR f IN fields] AS header,
         ['employee_id', 'yr', 'site_code', 'department', 'perf_score', 'leave_days',
          'scheduled_days', 'resigned'] AS required,
         list_sort([h FOR h IN header IF h IN required]) = list_sort(required) AS is_sound
  FROM split WHERE is_header
), picked AS (
  SELECT line_id, file_name, is_sound, len(fields) = len(header) AS is_whole,
         [nullif(regexp_replace(fields[list_position(header, r)],
                                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
          FOR r IN required] AS texts
  FROM split JOIN headers USING (file_name) WHERE NOT is_header AND text <> ''
), named AS (
  SELECT *, texts[1] AS employee_id, texts[2] AS yr, texts[3] AS site_code, texts[4] AS department,
         texts[5] AS perf_score, texts[6] AS leave_days, texts[7] AS scheduled_days,
         texts[8] AS resigned
  FROM picked
), typed AS (
  SELECT line_id,
         try_cast(regexp_extract(employee_id, '^[+-]?[0-9]+$') AS BIGINT) AS employee_id,
         try_cast(regexp_extract(yr, '^[+-]?[0-9]+$') AS BIGINT) AS yr,
         site_code, department,
         if(regexp_full_match(perf_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(perf_score AS DOUBLE)),
            try_cast(perf_score AS DOUBLE), NULL) AS perf_score,
         try_cast(regexp_extract(leave_days, '^[+-]?[0-9]+$') AS BIGINT) AS leave_days,
         try_cast(regexp_extract(scheduled_days, '^[+-]?[0-9]+$') AS BIGINT) AS scheduled_days,
         CASE resigned WHEN '0' THEN 0 WHEN '1' THEN 1 END AS resigned
  FROM named
), judged AS (
  SELECT line_id, file_name,
         CASE WHEN is_sound IS NOT TRUE THEN 'bad_header'
              WHEN is_whole IS NOT TRUE THEN 'malformed'
              WHEN employee_id IS NULL OR yr IS NULL
                OR list_count(texts[5:8])
                   > list_count([perf_score, leave_days, scheduled_days, resigned]) THEN 'bad_value'
              ELSE 'ok' END AS status
  FROM picked JOIN typed USING (line_id)
)
SELECT judged.*, typed.* EXCLUDE (line_id)
FROM judged LEFT JOIN typed ON typed.line_id = if(status = 'ok', judged.line_id, NULL)
