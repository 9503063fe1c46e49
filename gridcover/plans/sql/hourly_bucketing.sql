SELECT project_id, dataset_id, table_id, datetime, measurement_name, date_trunc('hour', datetime) AS data_datetime
FROM readings
