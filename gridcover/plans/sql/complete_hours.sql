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
),
wide AS (
    SELECT r.project_id, r.dataset_id, r.table_id, date_trunc('hour', r.datetime) AS data_datetime,
        count(*) FILTER (WHERE c.position = 1) AS DT1_B_VAB_count,
        count(*) FILTER (WHERE c.position = 2) AS DT1_B_VBC_count,
        count(*) FILTER (WHERE c.position = 3) AS DT1_B_VCA_count,
        count(*) FILTER (WHERE c.position = 4) AS DT2_B_VAB_count,
        count(*) FILTER (WHERE c.position = 5) AS DT2_B_VBC_count,
        count(*) FILTER (WHERE c.position = 6) AS DT2_B_VCA_count,
        count(*) FILTER (WHERE c.position = 7) AS DT3_B_VAB_count,
        count(*) FILTER (WHERE c.position = 8) AS DT3_B_VBC_count,
        count(*) FILTER (WHERE c.position = 9) AS DT3_B_VCA_count,
        count(*) FILTER (WHERE c.position = 10) AS GVEA_B_VAB_count,
        count(*) FILTER (WHERE c.position = 11) AS GVEA_B_VBC_count,
        count(*) FILTER (WHERE c.position = 12) AS GVEA_B_VCA_count,
        count(*) FILTER (WHERE c.position = 13) AS G3_B_VAB_count,
        count(*) FILTER (WHERE c.position = 14) AS G3_B_VBC_count,
        count(*) FILTER (WHERE c.position = 15) AS G3_B_VCA_count,
        count(*) FILTER (WHERE c.position = 16) AS G5_B_VAB_count,
        count(*) FILTER (WHERE c.position = 17) AS G5_B_VBC_count,
        count(*) FILTER (WHERE c.position = 18) AS G5_B_VCA_count,
        count(*) FILTER (WHERE c.position = 19) AS GVEA_B_Frequency_count,
        count(*) FILTER (WHERE c.position = 20) AS DT1_B_IA_count,
        count(*) FILTER (WHERE c.position = 21) AS DT1_B_IB_count,
        count(*) FILTER (WHERE c.position = 22) AS DT1_B_IC_count,
        count(*) FILTER (WHERE c.position = 23) AS DT2_B_IA_count,
        count(*) FILTER (WHERE c.position = 24) AS DT2_B_IB_count,
        count(*) FILTER (WHERE c.position = 25) AS DT2_B_IC_count,
        count(*) FILTER (WHERE c.position = 26) AS DT3_B_IA_count,
        count(*) FILTER (WHERE c.position = 27) AS DT3_B_IB_count,
        count(*) FILTER (WHERE c.position = 28) AS DT3_B_IC_count,
        count(*) FILTER (WHERE c.position = 29) AS GVEA_B_IA_count,
        count(*) FILTER (WHERE c.position = 30) AS GVEA_B_IB_count,
        count(*) FILTER (WHERE c.position = 31) AS GVEA_B_IC_count,
        count(*) FILTER (WHERE c.position = 32) AS G3_B_IA_count,
        count(*) FILTER (WHERE c.position = 33) AS G3_B_IB_count,
        count(*) FILTER (WHERE c.position = 34) AS G3_B_IC_count,
        count(*) FILTER (WHERE c.position = 35) AS G5_B_IA_count,
        count(*) FILTER (WHERE c.position = 36) AS G5_B_IB_count,
        count(*) FILTER (WHERE c.position = 37) AS G5_B_IC_count,
        count(*) FILTER (WHERE c.position = 38) AS DT1_B_VA_A_count,
        count(*) FILTER (WHERE c.position = 39) AS DT1_B_VA_C_count,
        count(*) FILTER (WHERE c.position = 40) AS DT2_B_VA_A_count,
        count(*) FILTER (WHERE c.position = 41) AS DT2_B_VA_C_count,
        count(*) FILTER (WHERE c.position = 42) AS DT3_B_VA_A_count,
        count(*) FILTER (WHERE c.position = 43) AS DT3_B_VA_C_count,
        count(*) FILTER (WHERE c.position = 44) AS DT1_B_W_Total_count,
        count(*) FILTER (WHERE c.position = 45) AS DT2_B_W_Total_count,
        count(*) FILTER (WHERE c.position = 46) AS DT3_B_W_Total_count
    FROM readings r
    JOIN key_rules kr USING (project_id, dataset_id, table_id)
    LEFT JOIN channel_rules c ON c.rule_set = kr.rule_set AND c.measurement_name = r.measurement_name
    WHERE r.datetime IS NOT NULL
    GROUP BY ALL
)
SELECT w.project_id, w.dataset_id, w.table_id, w.data_datetime AS ts_datetime, w.data_datetime, w.DT1_B_VAB_count, w.DT1_B_VBC_count, w.DT1_B_VCA_count, w.DT2_B_VAB_count, w.DT2_B_VBC_count, w.DT2_B_VCA_count, w.DT3_B_VAB_count, w.DT3_B_VBC_count, w.DT3_B_VCA_count, w.GVEA_B_VAB_count, w.GVEA_B_VBC_count, w.GVEA_B_VCA_count, w.G3_B_VAB_count, w.G3_B_VBC_count, w.G3_B_VCA_count, w.G5_B_VAB_count, w.G5_B_VBC_count, w.G5_B_VCA_count, w.GVEA_B_Frequency_count, w.DT1_B_IA_count, w.DT1_B_IB_count, w.DT1_B_IC_count, w.DT2_B_IA_count, w.DT2_B_IB_count, w.DT2_B_IC_count, w.DT3_B_IA_count, w.DT3_B_IB_count, w.DT3_B_IC_count, w.GVEA_B_IA_count, w.GVEA_B_IB_count, w.GVEA_B_IC_count, w.G3_B_IA_count, w.G3_B_IB_count, w.G3_B_IC_count, w.G5_B_IA_count, w.G5_B_IB_count, w.G5_B_IC_count, w.DT1_B_VA_A_count, w.DT1_B_VA_C_count, w.DT2_B_VA_A_count, w.DT2_B_VA_C_count, w.DT3_B_VA_A_count, w.DT3_B_VA_C_count, w.DT1_B_W_Total_count, w.DT2_B_W_Total_count, w.DT3_B_W_Total_count
FROM wide w JOIN complete c ON w.project_id = c.project_id AND w.dataset_id = c.dataset_id AND w.table_id = c.table_id AND w.data_datetime = c.hour
