-- Each department's bridge from last year's headcount to this year's.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), moves AS (
  SELECT now.yr, now.department, 'closing' AS side,
         CASE WHEN other.yr IS NULL THEN 'joined'
              WHEN other.department IS DISTINCT FROM now.department THEN 'moved_in' END AS move
  FROM panel now
  LEFT JOIN panel other ON other.employee_id = now.employee_id AND other.yr = now.yr - 1
  UNION ALL
  SELECT now.yr + 1, now.department, 'opening',
         CASE WHEN other.yr IS NULL THEN if(now.resigned = 1, 'resigned_out', 'other_out')
              WHEN other.department IS DISTINCT FROM now.department THEN 'moved_out' END
  FROM panel now
  LEFT JOIN panel other ON other.employee_id = now.employee_id AND other.yr = now.yr + 1
)
SELECT yr, department,
       count(*) FILTER (side = 'opening') AS opening,
       count(*) FILTER (move = 'joined') AS joined,
       count(*) FILTER (move = 'moved_in') AS moved_in,
       count(*) FILTER (move = 'moved_out') AS moved_out,
       count(*) FILTER (move = 'resigned_out') AS resigned_out,
       count(*) FILTER (move = 'other_out') AS other_out,
       count(*) FILTER (side = 'closing') AS closing
FROM moves WHERE yr IN (SELECT yr FROM panel) AND yr - 1 IN (SELECT yr FROM panel) GROUP BY ALL
