-- The training rows, each encoded from the other folds.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), train AS (
  SELECT *, (('0x' || md5(employee_id::VARCHAR)[1:8])::BIGINT % 5)::INT AS fold
  FROM panel WHERE resigned IN (0, 1) AND yr <= 2022
), basis AS (
  SELECT folds.fold, site_code, department, resigned
  FROM range(5) folds(fold) JOIN train ON train.fold <> folds.fold
), priors AS (
  SELECT fold, sum(resigned) / count(*) AS prior FROM basis GROUP BY ALL
), by_site AS (
  SELECT fold, site_code, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
), by_department AS (
  SELECT fold, department, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
)
SELECT employee_id, yr, r.fold,
       (coalesce(s.leavers, 0) + 10 * prior) / (coalesce(s.n, 0) + 10) AS site_code_te,
       (coalesce(d.leavers, 0) + 10 * prior) / (coalesce(d.n, 0) + 10) AS department_te
FROM train r
LEFT JOIN priors ON priors.fold = r.fold
LEFT JOIN by_site s ON s.fold = r.fold AND s.site_code IS NOT DISTINCT FROM r.site_code
LEFT JOIN by_department d ON d.fold = r.fold AND d.department IS NOT DISTINCT FROM r.department
