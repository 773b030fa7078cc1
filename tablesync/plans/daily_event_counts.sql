-- Events and distinct non-empty users per UTC day and event name, over the current events.
WITH t AS (
  SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM export_lines
), good AS (
  SELECT line_id, l FROM t
  WHERE l <> '' AND json_valid(l) AND json_type(l) = 'OBJECT'
    AND coalesce(json_type(l, '$.event'), '') = 'VARCHAR'
    AND coalesce(json_type(l, '$.properties'), '') = 'OBJECT'
    AND coalesce(json_type(l, '$.properties."$insert_id"'), '') = 'VARCHAR'
    AND json_extract_string(l, '$.properties."$insert_id"') <> ''
), v AS (
  SELECT line_id,
    json_extract_string(l, '$.properties."$insert_id"') AS insert_id,
    json_extract_string(l, '$.event') AS event,
    CASE WHEN json_type(l, '$.properties.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
         THEN make_timestamp(CAST(TRY_CAST(json_extract_string(l, '$.properties.time') AS DECIMAL(38, 6)) * 1000000 AS BIGINT)) END AS event_time,
    CASE WHEN json_type(l, '$.properties.distinct_id') = 'VARCHAR' THEN json_extract_string(l, '$.properties.distinct_id')
         WHEN json_type(l, '$.properties.distinct_id') = 'NULL' THEN NULL
         ELSE CAST(json_extract(l, '$.properties.distinct_id') AS VARCHAR) END AS distinct_id,
    TRY_CAST(json_extract_string(l, '$.properties.mp_processing_time_ms') AS BIGINT) AS pt
  FROM good
), cur AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY insert_id ORDER BY event_time DESC NULLS LAST, pt DESC NULLS LAST, line_id DESC) = 1
)
SELECT CAST(event_time AS DATE) AS event_date, event, count(*) AS events,
       count(DISTINCT CASE WHEN distinct_id <> '' THEN distinct_id END) AS users
FROM cur WHERE event_time IS NOT NULL GROUP BY 1, 2
