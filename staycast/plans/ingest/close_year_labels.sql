-- Unknown labels, filled from the last notice for an exit in the following year.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
)
SELECT p.employee_id, p.yr, if(exit_type = 'resignation', 1, 0) AS resigned, notice_id, exit_date
FROM panel p
LEFT JOIN exit_notices n ON n.employee_id = p.employee_id AND year(exit_date) = p.yr + 1
WHERE p.resigned IS NULL AND p.yr <= 2025
QUALIFY row_number() OVER (
  PARTITION BY p.employee_id, p.yr ORDER BY noticed_at DESC, notice_id DESC) = 1
