-- The share of resignation notices that had a flag in the 365 days before.
WITH notices AS (
  SELECT DISTINCT notice_id, employee_id, site_code, noticed_at
  FROM exit_notices WHERE exit_type = 'resignation' AND employee_id IS NOT NULL
), judged AS (
  SELECT *, EXISTS (
    FROM outside_scores s
    WHERE s.employee_id = notices.employee_id AND score BETWEEN 0.5 AND 1
      AND scored_at < noticed_at AND scored_at >= noticed_at - INTERVAL 365 DAY) AS had_flag
  FROM notices
)
SELECT date_trunc('month', noticed_at)::DATE AS month_start, site_code, count(*) AS notices,
       count(*) FILTER (had_flag) AS warned, avg(had_flag::INT) AS recall_score
FROM judged GROUP BY ALL
