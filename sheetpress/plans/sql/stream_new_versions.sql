SELECT DISTINCT path, modification_time, regexp_replace(path, '^file:/*', '/') AS local_path
FROM workbook_arrivals
