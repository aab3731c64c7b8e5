-- Each cohort's first exits by the end of each year.
WITH hires AS (
  SELECT year(hire_date)::INT AS hire_year, hire_channel, year(exit_date) AS exit_year, exit_type
  FROM employees e
  LEFT JOIN exit_notices n ON n.employee_id = e.employee_id AND exit_date >= hire_date
  WHERE year(hire_date) BETWEEN 2018 AND 2026
  QUALIFY row_number() OVER (PARTITION BY e.employee_id ORDER BY exit_date, notice_id DESC) = 1
)
SELECT hire_year, hire_channel, yr, count(*) AS hires,
       count(*) FILTER (exit_year <= yr AND exit_type = 'resignation') AS resignations,
       count(*) FILTER (exit_year <= yr AND exit_type IS DISTINCT FROM 'resignation')
         AS other_exits,
       avg(if(exit_year <= yr, 0, 1)) AS retained_share
FROM hires JOIN range(2018, 2027) calendar(yr) ON yr >= hire_year GROUP BY ALL
