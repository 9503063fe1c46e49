SELECT project_id, dataset_id, table_id, count(*) AS rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_times,
       count(*) FILTER (WHERE measurement_name IS NULL) AS null_names,
       min(datetime) AS first_ts, max(datetime) AS last_ts
FROM readings GROUP BY project_id, dataset_id, table_id
