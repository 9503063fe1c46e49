SELECT row_number() OVER (ORDER BY encode(project_id), encode(dataset_id), encode(table_id)) AS request_id,
       to_base64(encode(json_object('project_id', project_id, 'dataset_id', dataset_id, 'table_id', table_id)::VARCHAR)) AS data,
       project_id, dataset_id, table_id
FROM source_tables
