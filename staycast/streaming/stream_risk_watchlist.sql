-- Each scorer's first five per department among people who have not given notice.
WITH standing AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id ORDER BY yr DESC, score_id DESC) = 1
)
SELECT scorer, employee_id, department,
       row_number() OVER (PARTITION BY scorer, department ORDER BY score DESC, employee_id)::INT
         AS risk_rank,
       yr, score
FROM standing s
WHERE score BETWEEN 0 AND 1
  AND NOT EXISTS (FROM exit_notices n WHERE n.employee_id = s.employee_id AND year(exit_date) > yr)
QUALIFY risk_rank <= 5
