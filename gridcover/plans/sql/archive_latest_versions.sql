SELECT dash_id, max(archived_at) AS archived_at, arg_max(document, archived_at) AS document,
       count(*) AS versions
FROM dashboard_archive GROUP BY dash_id
