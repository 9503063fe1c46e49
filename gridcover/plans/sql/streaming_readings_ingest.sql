SELECT project_id, dataset_id, table_id, count(*) AS rows FROM readings GROUP BY project_id, dataset_id, table_id
