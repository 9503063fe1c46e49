SELECT project_id, dataset_id, table_id, count(*) AS rows,
       count(*) FILTER (WHERE datetime IS NULL) AS null_datetime,
       count(*) FILTER (WHERE measurement_name IS NULL) AS null_name,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE isnan(value)) AS nan_value
FROM readings GROUP BY project_id, dataset_id, table_id
