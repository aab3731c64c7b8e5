-- Every subset of every row's items, counted, where enough leavers hold it.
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
), baskets AS (
  SELECT resigned, list_filter([
           'site_code=' || site_code, 'department=' || department, 'job_family=' || job_family,
           if(tenure_years < 2, 'new_hire', NULL),
           if(isfinite(overtime_hours) AND overtime_hours > 250, 'long_hours', NULL),
           if(perf_change_1 < -0.45, 'perf_fell', NULL),
           if(leave_rate_change > 0.03, 'leave_rose', NULL)
         ], lambda item: item IS NOT NULL) AS items
  FROM history WHERE resigned IN (0, 1)
), subsets AS (
  SELECT resigned, list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS subset
  FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM baskets)
)
SELECT array_to_string(subset, '|') AS combination, len(subset)::INT AS n_items, count(*) AS n,
       sum(resigned)::BIGINT AS leavers, avg(resigned) / (SELECT avg(resigned) FROM baskets) AS lift
FROM subsets GROUP BY subset
HAVING leavers >= 5 AND 100 * leavers >= (SELECT sum(resigned) FROM baskets)
