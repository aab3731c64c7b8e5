-- The rate of each department at each site, smoothed towards the department's.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), train AS (
  SELECT * FROM panel WHERE resigned IN (0, 1) AND yr <= 2022
), by_department AS (
  SELECT department, count(*) AS n, sum(resigned) AS leavers FROM train GROUP BY ALL
), by_pair AS (
  SELECT site_code, department, count(*) AS n, sum(resigned) AS leavers FROM train GROUP BY ALL
), encoded AS (
  SELECT panel.*,
         (coalesce(leavers, 0) + 10 * (SELECT avg(resigned) FROM train)) / (coalesce(n, 0) + 10)
           AS department_te
  FROM panel LEFT JOIN by_department d ON d.department IS NOT DISTINCT FROM panel.department
  WHERE yr > 2022
)
SELECT employee_id, yr, department_te, coalesce(n, 0) AS pair_rows,
       (coalesce(leavers, 0) + 10 * department_te) / (pair_rows + 10) AS pair_te
FROM encoded e
LEFT JOIN by_pair p
  ON p.site_code IS NOT DISTINCT FROM e.site_code AND p.department IS NOT DISTINCT FROM e.department
