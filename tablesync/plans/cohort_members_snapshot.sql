-- Members of each cohort's newest accepted listing; run acceptance as a recursive walk over runs.
WITH RECURSIVE m AS (
  SELECT DISTINCT cohort_id, run_id, distinct_id FROM member_snapshots WHERE distinct_id <> ''
), c AS (
  SELECT cohort_id, run_id, count(*) AS n, row_number() OVER (PARTITION BY cohort_id ORDER BY run_id) AS rn FROM m GROUP BY cohort_id, run_id
), acc(cohort_id, rn, run_id, last_n, ok) AS (
  SELECT cohort_id, rn, run_id, n, true FROM c WHERE rn = 1
  UNION ALL
  SELECT c.cohort_id, c.rn, c.run_id, CASE WHEN c.n * 2 >= a.last_n THEN c.n ELSE a.last_n END, c.n * 2 >= a.last_n
  FROM acc a JOIN c ON c.cohort_id = a.cohort_id AND c.rn = a.rn + 1
), last_run AS (
  SELECT cohort_id, max(run_id) AS run_id FROM acc WHERE ok GROUP BY cohort_id
), names AS (
  SELECT cohort_id, run_id, max(cohort_name) AS cohort_name FROM member_snapshots WHERE distinct_id <> '' GROUP BY cohort_id, run_id
)
SELECT m.cohort_id, m.distinct_id, names.cohort_name, m.run_id
FROM m JOIN last_run USING (cohort_id, run_id) JOIN names USING (cohort_id, run_id)
