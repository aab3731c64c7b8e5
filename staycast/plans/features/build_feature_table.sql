-- The model input table. `omit` is the fold that a row must not see, or -1 for none.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), levels AS (
  SELECT * REPLACE (if(isfinite(perf_score), perf_score, NULL) AS perf_score),
         leave_days / nullif(scheduled_days, 0) AS leave_rate
  FROM panel
), history AS (
  SELECT now.*,
         now.perf_score - one.perf_score AS perf_change_1,
         now.perf_score - two.perf_score AS perf_change_2,
         now.leave_rate - one.leave_rate AS leave_rate_change
  FROM levels now
  LEFT JOIN levels one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
  LEFT JOIN levels two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
), folded AS (
  SELECT *, (('0x' || md5(employee_id::VARCHAR)[1:8])::BIGINT % 5)::INT AS fold,
         if(yr <= 2022, fold, -1) AS omit
  FROM history
), basis AS (
  SELECT folds.omit, site_code, department, resigned
  FROM range(-1, 5) folds(omit) JOIN folded ON fold <> folds.omit
  WHERE resigned IN (0, 1) AND yr <= 2022
), priors AS (
  SELECT omit, sum(resigned) / count(*) AS prior FROM basis GROUP BY ALL
), by_site AS (
  SELECT omit, site_code, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
), by_department AS (
  SELECT omit, department, count(*) AS n, sum(resigned) AS leavers FROM basis GROUP BY ALL
)
SELECT employee_id, yr,
       CASE WHEN yr <= 2022 THEN 'train' WHEN yr = 2023 THEN 'valid' ELSE 'test' END AS split,
       fold, perf_change_1, perf_change_2, leave_rate, leave_rate_change,
       (coalesce(s.leavers, 0) + 10 * prior) / (coalesce(s.n, 0) + 10) AS site_code_te,
       (coalesce(d.leavers, 0) + 10 * prior) / (coalesce(d.n, 0) + 10) AS department_te,
       resigned
FROM folded r
LEFT JOIN priors ON priors.omit = r.omit
LEFT JOIN by_site s ON s.omit = r.omit AND s.site_code IS NOT DISTINCT FROM r.site_code
LEFT JOIN by_department d ON d.omit = r.omit AND d.department IS NOT DISTINCT FROM r.department
