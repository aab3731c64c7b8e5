-- The best 2023 cutoff and F1.5 of the encoding-only score, for each smoothing.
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
  SELECT panel.*, m AS smoothing,
         (coalesce(s.leavers, 0) + m * prior) / (coalesce(s.n, 0) + m) AS site_code_te,
         (coalesce(d.leavers, 0) + m * prior) / (coalesce(d.n, 0) + m) AS department_te
  FROM (VALUES (1), (10), (100), (1000)) candidates(m), overall, panel
  LEFT JOIN by_site s ON s.site_code IS NOT DISTINCT FROM panel.site_code
  LEFT JOIN by_department d ON d.department IS NOT DISTINCT FROM panel.department
), scored AS (
  SELECT smoothing, resigned, floor((site_code_te + department_te) / 2 * 1000)::INT AS bucket
  FROM encoded WHERE yr = 2023 AND resigned IN (0, 1) AND bucket IS NOT NULL
), best AS (
  SELECT smoothing, cutoff,
         count(*) FILTER (bucket >= cutoff AND resigned = 1) AS tp,
         count(*) FILTER (bucket >= cutoff AND resigned = 0) AS fp,
         count(*) FILTER (bucket < cutoff AND resigned = 1) AS fn,
         13 * tp / (13 * tp + 9 * fn + 4 * fp) AS fbeta
  FROM (SELECT DISTINCT smoothing, bucket AS cutoff FROM scored) JOIN scored USING (smoothing)
  GROUP BY smoothing, cutoff
  QUALIFY row_number() OVER (PARTITION BY smoothing ORDER BY fbeta DESC, cutoff DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY fbeta DESC, smoothing DESC) = 1 AS is_best FROM best
