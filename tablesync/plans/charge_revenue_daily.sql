-- Daily captured revenue and refunds per currency over the current charges.
WITH pg AS (
  SELECT page_id, resource, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS b FROM charge_pages
), ok AS (
  SELECT * FROM pg WHERE http_status = 200 AND b IS NOT NULL AND json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.data'), '') = 'ARRAY'
), el AS (
  SELECT page_id, resource, fetched_at, i AS position, json_extract(b, '$.has_more') AS hm, json_extract(b, '$.data[' || i || ']') AS e
  FROM ok, unnest(range(CAST(json_array_length(b, '$.data') AS BIGINT))) AS u(i)
)
, c AS (
  SELECT CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS id, to_timestamp(CASE WHEN json_type(e, '$.created') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.created') AS BIGINT) WHEN json_type(e, '$.created') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.created'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.created')) AS BIGINT) END) AS created, CASE WHEN json_type(e, '$.amount') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.amount') AS BIGINT) WHEN json_type(e, '$.amount') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.amount'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.amount')) AS BIGINT) END AS amount,
    CASE WHEN json_type(e, '$.amount_refunded') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.amount_refunded') AS BIGINT) WHEN json_type(e, '$.amount_refunded') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.amount_refunded'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.amount_refunded')) AS BIGINT) END AS amount_refunded, CASE WHEN json_type(e, '$.currency') = 'VARCHAR' THEN json_extract_string(e, '$.currency') WHEN json_type(e, '$.currency') IS NULL OR json_type(e, '$.currency') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.currency') AS VARCHAR) END AS currency, CASE WHEN json_type(e, '$.paid') = 'BOOLEAN' THEN CAST(json_extract(e, '$.paid') AS BOOLEAN) END AS paid,
    CASE WHEN json_type(e, '$.refunded') = 'BOOLEAN' THEN CAST(json_extract(e, '$.refunded') AS BOOLEAN) END AS refunded, CASE WHEN json_type(e, '$.status') = 'VARCHAR' THEN json_extract_string(e, '$.status') WHEN json_type(e, '$.status') IS NULL OR json_type(e, '$.status') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.status') AS VARCHAR) END AS status, CASE WHEN json_type(e, '$.customer') = 'VARCHAR' THEN json_extract_string(e, '$.customer') WHEN json_type(e, '$.customer') IS NULL OR json_type(e, '$.customer') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.customer') AS VARCHAR) END AS customer,
    CASE WHEN json_type(e, '$.billing_details.address.country') = 'VARCHAR' THEN json_extract_string(e, '$.billing_details.address.country') WHEN json_type(e, '$.billing_details.address.country') IS NULL OR json_type(e, '$.billing_details.address.country') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.billing_details.address.country') AS VARCHAR) END AS billing_country, CASE WHEN json_type(e, '$.outcome.risk_score') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.outcome.risk_score') AS BIGINT) WHEN json_type(e, '$.outcome.risk_score') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.outcome.risk_score'), '^\s*[+-]?\d+\s*$') THEN CAST(trim(json_extract_string(e, '$.outcome.risk_score')) AS BIGINT) END AS risk_score,
    CASE WHEN json_type(e, '$.payment_method_details.card.brand') = 'VARCHAR' THEN json_extract_string(e, '$.payment_method_details.card.brand') WHEN json_type(e, '$.payment_method_details.card.brand') IS NULL OR json_type(e, '$.payment_method_details.card.brand') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.payment_method_details.card.brand') AS VARCHAR) END AS card_brand, CASE WHEN json_type(e, '$.metadata') IS NULL OR json_type(e, '$.metadata') = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.metadata') AS VARCHAR) END AS metadata, fetched_at, page_id, position
  FROM el WHERE resource = 'charges'
)
, cur AS (
  SELECT * FROM c WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
)
SELECT CAST(created AS DATE) AS created_date, currency, count(*) AS charges,
  count(*) FILTER (WHERE coalesce(paid, false) AND status = 'succeeded') AS paid_charges,
  CAST(coalesce(sum(amount) FILTER (WHERE coalesce(paid, false) AND status = 'succeeded'), 0) AS BIGINT) AS gross_amount,
  CAST(coalesce(sum(amount_refunded), 0) AS BIGINT) AS refunded_amount
FROM cur GROUP BY ALL
