-- Resignations among each employee's teammates and manager of the year before.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), led AS (
  SELECT * FROM panel WHERE manager_id <> employee_id
), teams AS (
  SELECT me.employee_id, me.yr + 1 AS yr, count(mate.resigned) AS teammates,
         count(*) FILTER (mate.resigned = 1) AS teammates_resigned,
         avg(mate.resigned) AS team_turnover, boss.resigned = 1 AS manager_resigned
  FROM led me
  LEFT JOIN (FROM led WHERE resigned IN (0, 1)) mate
    ON mate.manager_id = me.manager_id AND mate.yr = me.yr AND mate.employee_id <> me.employee_id
  LEFT JOIN (FROM panel WHERE resigned IN (0, 1)) boss
    ON boss.employee_id = me.manager_id AND boss.yr = me.yr
  GROUP BY ALL
)
SELECT employee_id, yr, teammates, teammates_resigned, team_turnover, manager_resigned
FROM panel LEFT JOIN teams USING (employee_id, yr)
