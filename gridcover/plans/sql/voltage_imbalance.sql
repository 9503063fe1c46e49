WITH used AS (
  SELECT project_id, dataset_id, table_id, left(measurement_name, length(measurement_name) - 6) AS device,
         date_trunc('hour', datetime)::TIMESTAMP AS hour, right(measurement_name, 3) AS line, value
  FROM readings
  WHERE datetime IS NOT NULL AND isfinite(value) AND length(measurement_name) > 6
    AND right(measurement_name, 6) IN ('-B_VAB', '-B_VBC', '-B_VCA')
), hours AS (
  SELECT project_id, dataset_id, table_id, device, hour,
         median(value) FILTER (line = 'VAB') AS median_vab, median(value) FILTER (line = 'VBC') AS median_vbc,
         median(value) FILTER (line = 'VCA') AS median_vca
  FROM used GROUP BY ALL
), means AS (
  SELECT *, (median_vab + median_vbc + median_vca) / 3 AS mean FROM hours
  WHERE median_vab IS NOT NULL AND median_vbc IS NOT NULL AND median_vca IS NOT NULL
)
SELECT * EXCLUDE (mean), CASE WHEN mean <> 0 THEN 100 * greatest(
  abs(median_vab - mean), abs(median_vbc - mean), abs(median_vca - mean)) / abs(mean) END AS imbalance_pct
FROM means
