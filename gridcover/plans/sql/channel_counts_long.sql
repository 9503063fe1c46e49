WITH key_rules AS (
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
)
SELECT n.project_id, n.dataset_id, n.table_id, n.hour, n.measurement_name, n.n,
       EXISTS (SELECT 1 FROM channel_rules r
               WHERE r.rule_set = kr.rule_set AND r.measurement_name = n.measurement_name) AS in_rules
FROM name_counts n JOIN key_rules kr USING (project_id, dataset_id, table_id)
