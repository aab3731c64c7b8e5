-- Promotions so far, years in the department and change of manager.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), steps AS (
  SELECT now.employee_id, now.yr, now.department,
         if(now.job_grade > one.job_grade, now.yr, NULL) AS promoted_in,
         now.manager_id <> one.manager_id AS manager_changed,
         now.yr - row_number() OVER (PARTITION BY now.employee_id, now.department ORDER BY now.yr)
           AS spell
  FROM panel now LEFT JOIN panel one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
)
SELECT employee_id, yr, count(promoted_in) OVER career AS promotions,
       yr - max(promoted_in) OVER career AS years_since_promotion,
       row_number() OVER (PARTITION BY employee_id, department, spell ORDER BY yr)
         AS years_in_department,
       manager_changed
FROM steps WINDOW career AS (PARTITION BY employee_id ORDER BY yr)
