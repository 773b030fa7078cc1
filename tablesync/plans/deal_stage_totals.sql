-- Count and whole-number amount total of current deals per stage.
WITH recs AS (
  SELECT record_id, fetched_at, record FROM crm_records
  WHERE object_type = 'deals' AND json_valid(record) AND json_type(record) = 'OBJECT'
    AND json_type(record, '$.id') = 'VARCHAR' AND json_extract_string(record, '$.id') <> ''
), ch AS (
  SELECT json_extract_string(record, '$.id') AS id,
    coalesce(json_extract(record, '$.archived') = 'true', false) AS is_delete,
    CASE WHEN coalesce(json_extract(record, '$.archived') = 'true', false)
         THEN coalesce(TRY_CAST(json_extract_string(record, '$.archivedAt') AS TIMESTAMPTZ), TRY_CAST(json_extract_string(record, '$.updatedAt') AS TIMESTAMPTZ))
         ELSE TRY_CAST(json_extract_string(record, '$.updatedAt') AS TIMESTAMPTZ) END AS seq,
    fetched_at, record_id,
    json_extract_string(record, '$.properties.dealstage') AS dealstage,
    json_extract_string(record, '$.properties.amount') AS amount_text
  FROM recs
), cur AS (
  SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, is_delete DESC, fetched_at DESC, record_id DESC) = 1
), deals AS (
  SELECT dealstage,
    CASE WHEN regexp_matches(amount_text, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')
         THEN CAST(trunc(CAST(trim(amount_text) AS DECIMAL(38, 9))) AS BIGINT) END AS amount
  FROM cur WHERE NOT is_delete
)
SELECT dealstage, count(*) AS deals, count(amount) AS with_amount, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM deals GROUP BY dealstage
