-- Primary keys, sequence column, ingestion mode and SCD type of every parameter set.
WITH d(source_table, d_keys, d_seq, d_mode) AS (VALUES
  ('places', ['id'], NULL, 'snapshot'), ('geocoder', ['place_id'], NULL, 'snapshot'),
  ('distance_matrix', ['origin_index', 'destination_index'], NULL, 'snapshot'), ('issues', ['id'], 'updated_at', 'cdc'),
  ('export_lines', ['$insert_id'], 'properties.time', 'cdc'), ('contacts', ['id'], 'updatedAt', 'cdc_with_deletes'),
  ('deals', ['id'], 'updatedAt', 'cdc_with_deletes'), ('tickets', ['id'], 'updated_at', 'cdc'), ('charges', ['id'], 'created', 'cdc'))
SELECT param_id, coalesce(primary_keys, d_keys) AS primary_keys, coalesce(sequence_by, d_seq) AS sequence_by,
  CASE WHEN scd_type = 'APPEND_ONLY' THEN 'append' ELSE coalesce(d_mode, 'cdc') END AS ingestion_type,
  CASE WHEN scd_type = 'APPEND_ONLY' THEN NULL ELSE coalesce(scd_type, 'SCD_TYPE_1') END AS scd_type
FROM sync_params LEFT JOIN d USING (source_table)
