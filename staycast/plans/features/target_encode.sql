-- The rows after 2022, encoded with the rates of the training rows.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), train AS (
  SELECT * FROM panel WHERE resigned IN (0, 1) AND yr <= 2022
), overall AS (
  SELECT sum(resigned) / count(*) AS prior FROM train
), by_site AS (
  SELECT site_code, count(*) AS n, sum(resigned) AS leavers FROM train GROUP BY ALL
), by_department AS (
  SELECT department, count(*) AS n, sum(resigned) AS leavers FROM train GROUP BY ALL
), encoded AS (
  SELECT panel.*,
         (coalesce(s.leavers, 0) + 10 * prior) / (coalesce(s.n, 0) + 10) AS site_code_te,
         (coalesce(d.leavers, 0) + 10 * prior) / (coalesce(d.n, 0) + 10) AS department_te
  FROM overall, panel
  LEFT JOIN by_site s ON s.site_code IS NOT DISTINCT FROM panel.site_code
  LEFT JOIN by_department d ON d.department IS NOT DISTINCT FROM panel.department
)
SELECT employee_id, yr, site_code_te, department_te FROM encoded WHERE yr > 2022
