-- Current contacts' catalogued properties typed: booleans, whole numbers and text.
WITH cat AS (
  SELECT object_type, list(name) AS names FROM crm_properties WHERE NOT archived GROUP BY object_type
), r AS (
  SELECT record_id, object_type, fetched_at, CASE WHEN json_valid(record) THEN record END AS j FROM crm_records
), c AS (
  SELECT record_id, object_type, fetched_at, j, json_extract_string(j, '$.id') AS id,
    coalesce(json_type(j, '$.archived') = 'BOOLEAN' AND CAST(json_extract(j, '$.archived') AS BOOLEAN), false) AS is_delete,
    CASE WHEN json_type(j, '$.updatedAt') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.updatedAt')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.updatedAt')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS updated_at, CASE WHEN json_type(j, '$.archivedAt') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.archivedAt')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.archivedAt')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS archived_at, CASE WHEN json_type(j, '$.createdAt') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(j, '$.createdAt')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN CAST(TRY_CAST(trim(json_extract_string(j, '$.createdAt')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS created_at,
    CASE object_type WHEN 'contacts' THEN 'companies' WHEN 'deals' THEN 'contacts' WHEN 'tickets' THEN 'contacts' END AS target
  FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AND json_extract_string(j, '$.id') <> ''
), s AS (
  SELECT *, CASE WHEN is_delete THEN coalesce(archived_at, updated_at) ELSE updated_at END AS seq FROM c
), cur AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY object_type, id ORDER BY seq DESC NULLS LAST, is_delete DESC, fetched_at DESC, record_id DESC) = 1
), a AS (
  SELECT cur.*, CASE WHEN target IS NULL THEN NULL ELSE json_extract(j, '$.associations."' || target || '"') END AS entry FROM cur WHERE NOT is_delete
), b AS (
  SELECT a.*, CASE WHEN json_type(entry, '$.results') = 'ARRAY' THEN CAST(json_extract(entry, '$.results') AS JSON[])
                   WHEN json_type(entry) = 'ARRAY' THEN CAST(entry AS JSON[]) END AS elems
  FROM a
), objs AS (
SELECT b.object_type, id, created_at, updated_at,
  map_from_entries(list_transform(list_filter(coalesce(json_keys(j, '$.properties'), []), lambda k: list_contains(coalesce(cat.names, []), k)),
                   lambda k: {'key': k, 'value': json_extract_string(j, '$.properties."' || k || '"')})) AS properties,
  CASE WHEN target IS NULL OR elems IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_transform(elems, lambda e: coalesce(CASE WHEN json_type(e) = 'OBJECT' THEN CASE WHEN json_type(e, '$.id') IS NULL OR json_type(e, '$.id') = 'NULL' THEN NULL WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') ELSE CAST(json_extract(e, '$.id') AS VARCHAR) END ELSE CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') WHEN json_type(e) = 'NULL' THEN NULL ELSE CAST(e AS VARCHAR) END END, '')) END AS associated_ids
FROM b LEFT JOIN cat ON cat.object_type = b.object_type
)
SELECT id, properties['email'] AS email, properties['firstname'] AS firstname, properties['lastname'] AS lastname,
  properties['phone'] AS phone, properties['jobtitle'] AS jobtitle, properties['company'] AS company,
  properties['lifecyclestage'] AS lifecyclestage, CASE WHEN properties['hs_email_optout'] IS NULL THEN NULL WHEN lower(trim(properties['hs_email_optout'])) IN ('true', 't', 'yes', 'y', '1') THEN true WHEN lower(trim(properties['hs_email_optout'])) IN ('false', 'f', 'no', 'n', '0', '') THEN false ELSE true END AS hs_email_optout,
  CASE WHEN regexp_matches(properties['num_notes'], '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN CAST(trunc(CAST(trim(properties['num_notes']) AS DECIMAL(38, 9))) AS BIGINT) END AS num_notes, properties['createdate'] AS createdate, properties['lastmodifieddate'] AS lastmodifieddate,
  CASE WHEN regexp_matches(properties['lead_score'], '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN CAST(trunc(CAST(trim(properties['lead_score']) AS DECIMAL(38, 9))) AS BIGINT) END AS lead_score
FROM objs WHERE object_type = 'contacts'
