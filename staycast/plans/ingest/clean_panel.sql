-- Hand-typed records, typed, with the last row of each readable key.
WITH trimmed AS (
  SELECT seq, nullif(regexp_replace(COLUMNS(* EXCLUDE (seq, remark, received_at)),
                                    '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
  FROM staff_extracts
), typed AS (
  SELECT seq,
         try_cast(regexp_extract(employee_id, '^[+-]?[0-9]+$') AS BIGINT) AS employee_id,
         try_cast(regexp_extract(yr, '^[+-]?[0-9]+$') AS BIGINT) AS yr,
         site_code, department,
         if(regexp_full_match(perf_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(perf_score AS DOUBLE)),
            try_cast(perf_score AS DOUBLE), NULL) AS perf_score,
         try_cast(regexp_extract(leave_days, '^[+-]?[0-9]+$') AS BIGINT) AS leave_days,
         try_cast(regexp_extract(scheduled_days, '^[+-]?[0-9]+$') AS BIGINT) AS scheduled_days,
         CASE resigned WHEN '0' THEN 0 WHEN '1' THEN 1 END AS resigned
  FROM trimmed
)
SELECT employee_id, yr, seq, site_code, department, perf_score, leave_days, scheduled_days, resigned
FROM typed
WHERE employee_id IS NOT NULL AND yr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
