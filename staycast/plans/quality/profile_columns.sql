-- Nulls, blanks, padding, different values and the commonest value of each raw column.
WITH names AS (
  SELECT unnest(range(9)) AS position,
         unnest(['employee_id', 'yr', 'site_code', 'department', 'perf_score', 'leave_days',
                 'scheduled_days', 'resigned', 'remark']) AS column_name
), cells AS (
  SELECT seq, unnest(range(9)) AS position,
         unnest([employee_id, yr, site_code, department, perf_score, leave_days, scheduled_days,
                 resigned, remark]) AS value
  FROM staff_extracts
), commonest AS (
  SELECT position, value AS top_value, count(*) AS top_count
  FROM cells WHERE value IS NOT NULL GROUP BY position, value
  QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(seq) AS n_rows, count(seq) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\pZ]*')) AS n_blank,
       count(*) FILTER (NOT regexp_full_match(value, '[\t-\r\x{85}\pZ]*')
                        AND regexp_matches(value, '^[\t-\r\x{85}\pZ]|[\t-\r\x{85}\pZ]$'))
         AS n_padded,
       count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
       top_value, top_count
FROM names LEFT JOIN cells USING (position) LEFT JOIN commonest USING (position)
GROUP BY ALL
