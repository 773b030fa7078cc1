-- Membership intervals over accepted runs: consecutive presence forms one interval.
WITH RECURSIVE m AS (
  SELECT DISTINCT cohort_id, run_id, distinct_id FROM member_snapshots WHERE distinct_id <> ''
), c AS (
  SELECT cohort_id, run_id, count(*) AS n, row_number() OVER (PARTITION BY cohort_id ORDER BY run_id) AS rn FROM m GROUP BY cohort_id, run_id
), acc(cohort_id, rn, run_id, last_n, ok) AS (
  SELECT cohort_id, rn, run_id, n, true FROM c WHERE rn = 1
  UNION ALL
  SELECT c.cohort_id, c.rn, c.run_id, CASE WHEN c.n * 2 >= a.last_n THEN c.n ELSE a.last_n END, c.n * 2 >= a.last_n
  FROM acc a JOIN c ON c.cohort_id = a.cohort_id AND c.rn = a.rn + 1
), runs AS (
  SELECT cohort_id, run_id, lag(run_id) OVER (PARTITION BY cohort_id ORDER BY run_id) AS prev,
         lead(run_id) OVER (PARTITION BY cohort_id ORDER BY run_id) AS nxt FROM acc WHERE ok
), starts AS (
  SELECT r.cohort_id, m.distinct_id, r.run_id AS valid_from_run FROM runs r JOIN m USING (cohort_id, run_id)
  WHERE r.prev IS NULL OR NOT EXISTS (SELECT 1 FROM m p WHERE p.cohort_id = r.cohort_id AND p.run_id = r.prev AND p.distinct_id = m.distinct_id)
), absent AS (
  SELECT r.cohort_id, m.distinct_id, r.nxt AS gone_at, r.run_id FROM runs r JOIN m USING (cohort_id, run_id)
  WHERE r.nxt IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m p WHERE p.cohort_id = r.cohort_id AND p.run_id = r.nxt AND p.distinct_id = m.distinct_id)
)
SELECT cohort_id, distinct_id, valid_from_run, valid_to_run, valid_to_run IS NULL AS is_current FROM (
  SELECT s.cohort_id, s.distinct_id, s.valid_from_run,
    (SELECT min(a.gone_at) FROM absent a WHERE a.cohort_id = s.cohort_id AND a.distinct_id = s.distinct_id AND a.run_id >= s.valid_from_run) AS valid_to_run
  FROM starts s
)
