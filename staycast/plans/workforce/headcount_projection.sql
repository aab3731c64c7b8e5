-- The latest year's headcount, multiplied five times by the full matrix of move shares.
WITH RECURSIVE panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), placed AS (
  SELECT employee_id, yr, department, dense_rank() OVER (ORDER BY department) AS unit,
         yr < max(yr) OVER () AS is_past
  FROM panel
), units AS (
  SELECT unit, department, count_if(is_past) AS past_rows, count_if(NOT is_past) AS staff
  FROM placed GROUP BY ALL
), moves AS (
  SELECT now.unit AS source, later.unit AS target, count(*) AS movers
  FROM placed now JOIN placed later ON later.employee_id = now.employee_id AND later.yr = now.yr + 1
  GROUP BY ALL
), shares AS (
  SELECT a.unit AS source, b.unit AS target,
         if(a.past_rows = 0, (a.unit = b.unit)::INT, coalesce(movers, 0) / a.past_rows) AS share
  FROM units a CROSS JOIN units b LEFT JOIN moves ON source = a.unit AND target = b.unit
), steps(unit, years_ahead, expected_headcount) AS (
  SELECT unit, 0, staff::DOUBLE FROM units
  UNION ALL
  SELECT target, years_ahead + 1, sum(expected_headcount * share)
  FROM steps JOIN shares ON source = unit WHERE years_ahead < 5 GROUP BY ALL
)
SELECT department, years_ahead, expected_headcount
FROM steps JOIN units USING (unit) WHERE years_ahead > 0
