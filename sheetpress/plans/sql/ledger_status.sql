SELECT if(failed, 'failed', 'converted') AS status, count(*) AS n_rows,
       count(DISTINCT path) AS n_paths, count(DISTINCT (path, modification_time)) AS n_versions,
       sum(length)::BIGINT AS total_bytes, max(modification_time) AS last_modified
FROM attempts
GROUP BY ALL
