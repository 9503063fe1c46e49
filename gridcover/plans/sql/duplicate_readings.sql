WITH groups AS (
    SELECT project_id, dataset_id, table_id, datetime, measurement_name, value, count(*) AS size
    FROM readings GROUP BY ALL
)
SELECT project_id, dataset_id, table_id, count(*) FILTER (WHERE size >= 2) AS dup_groups, sum(size - 1) AS extra_rows, sum(size) AS rows
FROM groups GROUP BY project_id, dataset_id, table_id HAVING count(*) FILTER (WHERE size >= 2) > 0
