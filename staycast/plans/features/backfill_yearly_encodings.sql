-- Every panel row, encoded from the labelled rows of earlier years.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), basis AS (
  SELECT later.yr, site_code, department, resigned
  FROM (SELECT DISTINCT yr FROM panel) later JOIN panel ON panel.yr < later.yr
  WHERE resigned IN (0, 1)
), priors AS (
  SELECT yr, sum(resigned) / count(*) AS prior FROM basis GROUP BY ALL
), by_site AS (
  SELECT yr, site_code, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
), by_department AS (
  SELECT yr, department, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
)
SELECT employee_id, r.yr, prior,
       (coalesce(s.leavers, 0) + 10 * prior) / (coalesce(s.n, 0) + 10) AS site_code_te,
       (coalesce(d.leavers, 0) + 10 * prior) / (coalesce(d.n, 0) + 10) AS department_te
FROM panel r
LEFT JOIN priors ON priors.yr = r.yr
LEFT JOIN by_site s ON s.yr = r.yr AND s.site_code IS NOT DISTINCT FROM r.site_code
LEFT JOIN by_department d ON d.yr = r.yr AND d.department IS NOT DISTINCT FROM r.department
