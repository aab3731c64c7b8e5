-- Every employee's chain of managers, walked link by link until it ends or repeats.
WITH RECURSIVE panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), chains AS (
  SELECT yr, resigned, [employee_id] AS visited, manager_id AS upcoming FROM panel
  UNION ALL
  SELECT chains.yr, chains.resigned, list_append(visited, upcoming), panel.manager_id
  FROM chains JOIN panel ON panel.employee_id = upcoming AND panel.yr = chains.yr
  WHERE NOT list_contains(visited, upcoming)
)
SELECT visited[-1] AS manager_id, yr, count(*) FILTER (len(visited) = 2) AS direct_reports,
       count(*) AS all_reports, max(len(visited) - 1)::INT AS levels,
       count(*) FILTER (resigned IN (0, 1)) AS labelled_reports,
       count(*) FILTER (resigned = 1) AS leavers,
       avg(resigned) FILTER (resigned IN (0, 1)) AS attrition_rate
FROM chains WHERE len(visited) > 1 GROUP BY ALL
