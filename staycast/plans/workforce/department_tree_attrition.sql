-- Headcount and leavers of each department and all that it covers.
WITH RECURSIVE panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), covers(unit, member) AS (
  SELECT department, department FROM departments
  UNION
  SELECT unit, department FROM covers JOIN departments ON parent_department = member
)
SELECT unit AS department, yr, count(*) FILTER (unit = member) AS own_headcount,
       count(*) AS headcount, sum(resigned)::BIGINT AS leavers, avg(resigned) AS attrition_rate
FROM covers JOIN panel ON panel.department = member
WHERE resigned IN (0, 1) GROUP BY unit, yr
