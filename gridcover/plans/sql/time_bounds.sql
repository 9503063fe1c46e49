SELECT project_id, dataset_id, table_id, min(datetime) AS lo, max(datetime) AS hi, count(*) AS rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_times
FROM readings GROUP BY project_id, dataset_id, table_id
