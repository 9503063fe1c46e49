SELECT rule_set, position, measurement_name,
       replace(measurement_name, '-', '_') || '_count' AS count_column,
       min_count, min_count IS NOT NULL AS gated
FROM channel_rules
