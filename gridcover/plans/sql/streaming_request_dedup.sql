SELECT request_id, message_id, publish_time, data FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY request_id) AS rn FROM requests
) WHERE rn = 1
