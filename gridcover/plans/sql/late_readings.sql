WITH dated AS (
    SELECT *, try_strptime(dataset_id, '%Y_%m_%d')::DATE AS day
    FROM readings
    WHERE regexp_full_match(dataset_id, '[0-9]{4}_[0-9]{2}_[0-9]{2}') AND datetime IS NOT NULL
)
SELECT project_id, dataset_id, table_id,
       count(*) FILTER (WHERE CAST(datetime AS DATE) < day) AS before,
       count(*) FILTER (WHERE CAST(datetime AS DATE) > day) AS after,
       min(datetime) FILTER (WHERE CAST(datetime AS DATE) <> day) AS earliest,
       max(datetime) FILTER (WHERE CAST(datetime AS DATE) <> day) AS latest
FROM dated WHERE day IS NOT NULL
GROUP BY project_id, dataset_id, table_id HAVING count(*) FILTER (WHERE CAST(datetime AS DATE) <> day) > 0
