WITH used AS (
    SELECT * FROM readings
    WHERE datetime IS NOT NULL AND measurement_name IS NOT NULL AND value IS NOT NULL AND isfinite(value)
), periods AS (
    SELECT *, 'minute' AS resolution, date_trunc('minute', datetime)::TIMESTAMP AS start FROM used
    UNION ALL
    SELECT *, 'hour', date_trunc('hour', datetime)::TIMESTAMP FROM used
    UNION ALL
    SELECT *, 'day', date_trunc('day', datetime)::TIMESTAMP FROM used
)
SELECT project_id, table_id, measurement_name, resolution, start, count(*) AS samples,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM periods
GROUP BY ALL
