-- Rates of flags, hits and false alarms by sex and by decade of age.
WITH latest AS (
  SELECT * FROM outside_scores
  QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
), scores AS (
  SELECT * FROM latest WHERE score BETWEEN 0 AND 1 AND resigned IN (0, 1)
), grouped AS (
  SELECT scorer, resigned, (score >= 0.5)::INT AS flagged,
         avg((score >= 0.5)::INT) OVER (PARTITION BY scorer) AS overall,
         unnest(['sex', 'age_decade']) AS attribute,
         unnest([sex, (10 * floor((yr - birth_year) / 10))::BIGINT::VARCHAR]) AS group_value
  FROM scores LEFT JOIN employees USING (employee_id)
)
SELECT scorer, attribute, group_value, count(*) AS n, avg(flagged) AS flag_rate,
       coalesce(avg(flagged) FILTER (resigned = 1), 0) AS recall_score,
       coalesce(avg(flagged) FILTER (resigned = 0), 0) AS false_alarm_rate,
       coalesce(avg(flagged) / nullif(max(overall), 0), 0) AS flag_ratio
FROM grouped GROUP BY ALL
