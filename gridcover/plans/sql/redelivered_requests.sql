SELECT message_id, count(*) AS deliveries, list(request_id ORDER BY request_id) AS request_ids,
       min(request_id) AS first_request_id,
       count(DISTINCT coalesce(data, '<null>')) = 1 AND (count(data) = 0 OR count(data) = count(*)) AS same_data
FROM requests GROUP BY message_id HAVING count(*) > 1
