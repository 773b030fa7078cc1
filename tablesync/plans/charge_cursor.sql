-- Next cursor per payment resource from the records of good list pages.
WITH good AS (
  SELECT resource, body FROM charge_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.data'), '') = 'ARRAY'
), recs AS (
  SELECT resource, unnest(json_extract(body, '$.data[*]')) AS r FROM good
), agg AS (
  SELECT resource, max(CASE WHEN json_type(r, '$.created') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(r, '$.created') AS BIGINT)
                            WHEN json_type(r, '$.created') = 'VARCHAR' THEN TRY_CAST(json_extract_string(r, '$.created') AS BIGINT) END) AS m,
         count(*) AS n
  FROM recs GROUP BY resource
), base AS (SELECT * FROM (VALUES ('charges', 1735689600), ('customers', 1735689600)) t(resource, previous))
SELECT base.resource, CAST(greatest(previous, coalesce(m, previous)) AS BIGINT) AS next_cursor, CAST(coalesce(n, 0) AS BIGINT) AS record_count
FROM base LEFT JOIN agg USING (resource)
