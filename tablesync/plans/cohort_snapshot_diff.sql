-- Inserts and deletes between consecutive accepted listings of each cohort.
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
  SELECT cohort_id, run_id, lag(run_id) OVER (PARTITION BY cohort_id ORDER BY run_id) AS prev FROM acc WHERE ok
)
SELECT r.cohort_id, r.run_id, m.distinct_id, 'insert' AS change, r.prev AS previous_run_id
FROM runs r JOIN m ON m.cohort_id = r.cohort_id AND m.run_id = r.run_id
WHERE r.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m p WHERE p.cohort_id = r.cohort_id AND p.run_id = r.prev AND p.distinct_id = m.distinct_id)
UNION ALL
SELECT r.cohort_id, r.run_id, m.distinct_id, 'delete', r.prev
FROM runs r JOIN m ON m.cohort_id = r.cohort_id AND m.run_id = r.prev
WHERE r.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m p WHERE p.cohort_id = r.cohort_id AND p.run_id = r.run_id AND p.distinct_id = m.distinct_id)
