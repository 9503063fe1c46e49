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
),
key_rules AS (
    -- every table with readings, and its rule set (rate_1s when uncatalogued or unset)
    SELECT k.project_id, k.dataset_id, k.table_id, coalesce(s.rule_set, 'rate_1s') AS rule_set
    FROM (SELECT DISTINCT project_id, dataset_id, table_id FROM readings) k
    LEFT JOIN source_tables s USING (project_id, dataset_id, table_id)
),
bounds AS (
    SELECT project_id, dataset_id, table_id, min(datetime) AS lo, max(datetime) AS hi
    FROM readings GROUP BY project_id, dataset_id, table_id
),
spine AS (
    -- steps of one hour from the untruncated earliest time while not past the latest, floored
    SELECT DISTINCT project_id, dataset_id, table_id, date_trunc('hour', t) AS ts_datetime
    FROM (SELECT project_id, dataset_id, table_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS t
          FROM bounds WHERE lo IS NOT NULL)
),
spine_aligned AS (
    SELECT project_id, dataset_id, table_id, unnest(generate_series(date_trunc('hour', lo), date_trunc('hour', hi), INTERVAL 1 HOUR)) AS ts_datetime
    FROM bounds WHERE lo IS NOT NULL
),
name_counts AS (
    SELECT project_id, dataset_id, table_id, date_trunc('hour', datetime) AS hour, measurement_name, count(*) AS n
    FROM readings WHERE datetime IS NOT NULL GROUP BY ALL
),
observed AS (
    -- hours holding a timed row, with the table's rule set
    SELECT DISTINCT n.project_id, n.dataset_id, n.table_id, n.hour, kr.rule_set
    FROM name_counts n JOIN key_rules kr USING (project_id, dataset_id, table_id)
),
rule_long AS (
    -- every observed hour on the axis times every rule channel of the table, count 0 when absent
    SELECT o.project_id, o.dataset_id, o.table_id, o.hour, o.rule_set, r.position,
           r.measurement_name, r.min_count, coalesce(n.n, 0) AS n
    FROM observed o
    JOIN spine s ON s.project_id = o.project_id AND s.dataset_id = o.dataset_id
                AND s.table_id = o.table_id AND s.ts_datetime = o.hour
    JOIN channel_rules r ON r.rule_set = o.rule_set
    LEFT JOIN name_counts n ON n.project_id = o.project_id AND n.dataset_id = o.dataset_id
                AND n.table_id = o.table_id AND n.hour = o.hour AND n.measurement_name = r.measurement_name
),
complete AS (
    -- observed axis hours where no gated channel is below its minimum
    SELECT project_id, dataset_id, table_id, hour
    FROM rule_long GROUP BY project_id, dataset_id, table_id, hour
    HAVING count(*) FILTER (WHERE min_count IS NOT NULL AND n < min_count) = 0
    UNION
    SELECT o.project_id, o.dataset_id, o.table_id, o.hour
    FROM observed o
    JOIN spine s ON s.project_id = o.project_id AND s.dataset_id = o.dataset_id
                AND s.table_id = o.table_id AND s.ts_datetime = o.hour
    WHERE NOT EXISTS (SELECT 1 FROM channel_rules r WHERE r.rule_set = o.rule_set)
),
firsts AS (SELECT project_id, dataset_id, table_id, min(hour) AS first_ts FROM complete GROUP BY project_id, dataset_id, table_id),
template AS (
    SELECT template FROM templates WHERE template_name = 'bus_b_baseline.json'
),
template_ok AS (
    SELECT coalesce((
        SELECT json_valid(t.template) AND json_type(t.template) = 'OBJECT'
           AND json_type(t.template, '$.time') = 'OBJECT'
           AND json_type(t.template, '$.panels') = 'ARRAY'
           AND NOT EXISTS (
               SELECT 1 FROM (SELECT unnest(json_extract(t.template, '$.panels[*]')) AS p)
               WHERE json_type(p) <> 'OBJECT' OR coalesce(json_type(p, '$.targets'), 'NULL') <> 'ARRAY'
                  OR EXISTS (SELECT 1 FROM (SELECT unnest(json_extract(p, '$.targets[*]')) AS tg)
                             WHERE json_type(tg) <> 'OBJECT'
                                OR (json_exists(tg, '$.rawSql') AND json_type(tg, '$.rawSql') <> 'VARCHAR')))
        FROM template t), false) AS ok
),
outcomes AS (
    SELECT i.request_id, i.project_id, i.dataset_id, i.table_id,
           CASE WHEN i.intake_status IS NOT NULL THEN i.intake_status
                WHEN f.first_ts IS NULL THEN 'no_complete_bucket'
                WHEN NOT (SELECT ok FROM template_ok) THEN 'bad_template'
                ELSE 'ok' END AS status
    FROM intake i LEFT JOIN firsts f ON f.project_id = i.project_id AND f.dataset_id = i.dataset_id AND f.table_id = i.table_id
)
SELECT dataset_id || '_SW_Grid_Base_Line_VTND_Bus_B.json' AS dash_id,
       count(DISTINCT (project_id, dataset_id, table_id)) AS keys, count(*) AS requests,
       max(request_id) AS winner_request_id
FROM outcomes WHERE status = 'ok'
GROUP BY 1 HAVING count(DISTINCT (project_id, dataset_id, table_id)) > 1
