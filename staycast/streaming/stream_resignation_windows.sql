-- Different resigning people and sites per department in the 28 days from each Monday.
SELECT department, (date_trunc('week', noticed_at) - to_weeks(weeks_back))::DATE AS window_start,
       count(DISTINCT employee_id) AS leavers, count(DISTINCT site_code) AS sites
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM exit_notices)
WHERE exit_type = 'resignation' AND employee_id IS NOT NULL
GROUP BY ALL
