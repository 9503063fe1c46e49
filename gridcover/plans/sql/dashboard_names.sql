WITH decoded_text AS (
    SELECT request_id, message_id, publish_time, data,
           CASE WHEN data IS NOT NULL AND data <> '' THEN try(decode(from_base64(data))) END AS text
    FROM requests
),
parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM decoded_text
),
decoded AS (
    SELECT request_id, message_id, publish_time, data,
           coalesce(json_type(j) = 'OBJECT', false) AS decoded,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.project_id') = 'VARCHAR' THEN json_extract_string(j, '$.project_id') END AS project_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.dataset_id') = 'VARCHAR' THEN json_extract_string(j, '$.dataset_id') END AS dataset_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.table_id') = 'VARCHAR' THEN json_extract_string(j, '$.table_id') END AS table_id
    FROM parsed
),
checked AS (
    SELECT *,
           CASE WHEN NOT decoded
                  OR regexp_matches(coalesce(project_id, ''), '[/\\`]')
                  OR regexp_matches(coalesce(dataset_id, ''), '[/\\`]')
                  OR regexp_matches(coalesce(table_id, ''), '[/\\`]') THEN 'bad_envelope'
                WHEN project_id IS NULL OR project_id = '' OR dataset_id IS NULL OR dataset_id = ''
                  OR table_id IS NULL OR table_id = '' THEN 'missing_parameter' END AS status
    FROM decoded
),
intake AS (
    SELECT c.*,
           coalesce(c.status, CASE WHEN NOT EXISTS (
               SELECT 1 FROM source_tables s WHERE s.project_id = c.project_id
                 AND s.dataset_id = c.dataset_id AND s.table_id = c.table_id) THEN 'source_not_found' END) AS intake_status
    FROM checked c
)
SELECT request_id, project_id, dataset_id, table_id,
       'SW Grid Base Line - VT&D - Bus B ' || replace(dataset_id, '_', '-') AS title,
       dataset_id || '_SW_Grid_Base_Line_VTND_Bus_B.json' AS dash_id
FROM checked WHERE status IS NULL
