-- Each panel row with each rule that it breaks.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), checked AS (
  SELECT p.employee_id, p.yr, p.seq,
         e.employee_id IS NULL AS unknown_employee,
         p.site_code IS NOT NULL AND p.site_code NOT IN (SELECT site_code FROM sites)
           AS unknown_site,
         p.department IS NOT NULL AND p.department NOT IN (SELECT department FROM departments)
           AS unknown_department,
         isnan(p.perf_score) OR p.perf_score < 1 OR p.perf_score > 5 AS bad_perf,
         p.leave_days < 0 OR p.leave_days > p.scheduled_days AS bad_leave,
         p.yr < year(e.hire_date) AS before_hire,
         previous.yr IS NULL AND p.yr > min(p.yr) OVER (PARTITION BY p.employee_id) AS year_gap,
         previous.resigned = 1 AS after_resignation,
         p.manager_id = p.employee_id OR (p.manager_id IS NOT NULL AND manager.yr IS NULL)
           AS bad_manager
  FROM panel p
  LEFT JOIN employees e ON e.employee_id = p.employee_id
  LEFT JOIN panel previous ON previous.employee_id = p.employee_id AND previous.yr = p.yr - 1
  LEFT JOIN panel manager ON manager.employee_id = p.manager_id AND manager.yr = p.yr
)
SELECT employee_id, yr, rule_name, seq
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (employee_id, yr, seq)) INTO NAME rule_name VALUE broken)
WHERE broken
