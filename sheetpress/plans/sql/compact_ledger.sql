SELECT file_id AS id, path, modification_time, max(dest_path) AS dest_path, max(length) AS length,
       count(*) AS n_attempts
FROM attempts
GROUP BY file_id, path, modification_time
