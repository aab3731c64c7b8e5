-- Weight of evidence per category, and information value per feature.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), stacked AS (
  SELECT resigned,
         unnest(['site_code', 'department', 'job_family', 'education', 'hire_channel']) AS feature,
         unnest([site_code, department, job_family, education, hire_channel]) AS category
  FROM panel LEFT JOIN employees USING (employee_id) WHERE resigned IN (0, 1)
), counts AS (
  SELECT feature, category, sum(resigned)::BIGINT AS leavers, sum(1 - resigned)::BIGINT AS stayers
  FROM stacked GROUP BY ALL
), shares AS (
  SELECT *, (leavers + 0.5) / sum(leavers + 0.5) OVER (PARTITION BY feature) AS p,
         (stayers + 0.5) / sum(stayers + 0.5) OVER (PARTITION BY feature) AS q
  FROM counts
)
SELECT feature, category, leavers, stayers, ln(p / q) AS woe,
       sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS information_value
FROM shares
