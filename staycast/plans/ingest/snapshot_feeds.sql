-- The delivered rows and the different records of each feed.
SELECT 'staff_years' AS feed, count(*) AS delivered_rows,
       count(DISTINCT (employee_id, yr)) AS current_rows
FROM staff_years
UNION ALL
SELECT 'outside_scores', count(*), count(DISTINCT (scorer, employee_id, yr)) FROM outside_scores
UNION ALL
SELECT 'timesheets', count(*), count(DISTINCT (employee_id, month_start)) FROM timesheets
