-- Unlisted codes, with the one listed code that differs only in padding or ASCII case.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), listed AS (
  SELECT 'site_code' AS feature, site_code AS category FROM sites
  UNION ALL
  SELECT 'department', department FROM departments
), unknown AS (
  SELECT feature, category, count(*) AS n_rows,
         regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed
  FROM (SELECT unnest(['site_code', 'department']) AS feature,
               unnest([site_code, department]) AS category FROM panel)
  ANTI JOIN listed USING (feature, category)
  WHERE category IS NOT NULL GROUP BY ALL
), letters AS (
  SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, lower(capitals) AS smalls
)
SELECT u.feature, u.category, n_rows,
       CASE WHEN bool_or(l.category = trimmed) THEN trimmed
            WHEN count(*) = 1 THEN max(l.category) END AS suggestion
FROM (FROM unknown, letters) u
LEFT JOIN listed l ON l.feature = u.feature
  AND translate(l.category, capitals, smalls) = translate(trimmed, capitals, smalls)
GROUP BY u.feature, u.category, n_rows, trimmed
