-- Numeric attributes with their gaps filled by training means, and marked.
WITH panel AS (
  SELECT * FROM staff_years
  QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
), numbers AS (
  SELECT employee_id, yr, resigned,
         if(isfinite(perf_score::DOUBLE), perf_score, NULL) AS perf_score,
         if(isfinite(overtime_hours::DOUBLE), overtime_hours, NULL) AS overtime_hours,
         if(isfinite(training_hours::DOUBLE), training_hours, NULL) AS training_hours,
         if(isfinite(commute_km::DOUBLE), commute_km, NULL) AS commute_km
  FROM panel
), fills AS (
  SELECT coalesce(avg(COLUMNS(* EXCLUDE (employee_id, yr, resigned))), 0)
  FROM numbers WHERE resigned IN (0, 1) AND yr <= 2022
)
SELECT employee_id, yr,
       coalesce(n.perf_score, f.perf_score) AS perf_score,
       (n.perf_score IS NULL)::INT AS perf_score_missing,
       coalesce(n.overtime_hours, f.overtime_hours) AS overtime_hours,
       (n.overtime_hours IS NULL)::INT AS overtime_hours_missing,
       coalesce(n.training_hours, f.training_hours) AS training_hours,
       (n.training_hours IS NULL)::INT AS training_hours_missing,
       coalesce(n.commute_km, f.commute_km) AS commute_km,
       (n.commute_km IS NULL)::INT AS commute_km_missing
FROM numbers n, fills f
