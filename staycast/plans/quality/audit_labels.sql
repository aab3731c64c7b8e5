-- Known labels that differ from the last notice for an exit in the following year.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), noticed AS (
  SELECT p.employee_id, p.yr, p.resigned, notice_id, exit_date, exit_type
  FROM panel p
  LEFT JOIN exit_notices n ON n.employee_id = p.employee_id AND year(exit_date) = p.yr + 1
  QUALIFY row_number() OVER (
    PARTITION BY p.employee_id, p.yr ORDER BY noticed_at DESC, notice_id DESC) = 1
)
SELECT employee_id, yr, resigned,
       CASE WHEN resigned = 0 AND exit_type = 'resignation' THEN 'unlabelled_resignation'
            WHEN resigned = 1 AND notice_id IS NULL THEN 'no_notice'
            WHEN resigned = 1 AND exit_type IS DISTINCT FROM 'resignation' THEN 'other_exit'
       END AS finding,
       notice_id, exit_date
FROM noticed WHERE finding IS NOT NULL
