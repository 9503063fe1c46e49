SELECT dash_id, archived_at, document
FROM dashboard_archive
QUALIFY row_number() OVER (PARTITION BY dash_id ORDER BY archived_at DESC, encode(document) DESC) = 1
