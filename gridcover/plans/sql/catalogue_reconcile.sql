WITH cat AS (SELECT DISTINCT project_id, dataset_id, table_id FROM source_tables),
present AS (SELECT project_id, dataset_id, table_id, count(*) AS rows FROM readings GROUP BY project_id, dataset_id, table_id)
SELECT coalesce(c.project_id, p.project_id) AS project_id,
       coalesce(c.dataset_id, p.dataset_id) AS dataset_id,
       coalesce(c.table_id, p.table_id) AS table_id,
       c.project_id IS NOT NULL AS in_catalogue,
       p.project_id IS NOT NULL AS has_rows,
       coalesce(p.rows, 0) AS rows,
       CASE WHEN p.project_id IS NULL THEN 'empty_table'
            WHEN c.project_id IS NULL THEN 'uncatalogued' END AS issue
FROM cat c FULL OUTER JOIN present p ON c.project_id = p.project_id AND c.dataset_id = p.dataset_id AND c.table_id = p.table_id
