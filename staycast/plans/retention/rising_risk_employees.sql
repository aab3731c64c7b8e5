-- Scores that crossed 0.5 since the year before, with the changes in rating and leave.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1
), panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), levels AS (
  SELECT * REPLACE (if(isfinite(perf_score), perf_score, NULL) AS perf_score),
         leave_days / nullif(scheduled_days, 0) AS leave_rate
  FROM panel
), history AS (
  SELECT now.*,
         now.perf_score - one.perf_score AS perf_change_1,
         now.perf_score - two.perf_score AS perf_change_2,
         now.leave_rate - one.leave_rate AS leave_rate_change
  FROM levels now
  LEFT JOIN levels one ON one.employee_id = now.employee_id AND one.yr = now.yr - 1
  LEFT JOIN levels two ON two.employee_id = now.employee_id AND two.yr = now.yr - 2
)
SELECT now.scorer, now.employee_id, now.yr, now.score, one.score AS previous_score,
       perf_change_1, leave_rate_change
FROM scores now
JOIN scores one
  ON one.scorer = now.scorer AND one.employee_id = now.employee_id AND one.yr = now.yr - 1
LEFT JOIN history ON history.employee_id = now.employee_id AND history.yr = now.yr
WHERE now.score >= 0.5 AND one.score < 0.5
