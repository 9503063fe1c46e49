WITH times AS (
    SELECT project_id, dataset_id, table_id, datetime AS t, count(*) AS rows FROM readings WHERE datetime IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR (epoch_us(t) - epoch_us(lag(t) OVER w)) / 1e6 > 600
                   THEN 1 ELSE 0 END AS starts
    FROM times WINDOW w AS (PARTITION BY project_id, dataset_id, table_id ORDER BY t)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY project_id, dataset_id, table_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
    FROM flagged
)
SELECT project_id, dataset_id, table_id, min(t) AS session_start, max(t) AS session_end, sum(rows) AS rows
FROM numbered GROUP BY project_id, dataset_id, table_id, session
