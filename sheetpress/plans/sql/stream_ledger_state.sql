SELECT path, latest_time, max(dest_path) FILTER (modification_time = latest_time) AS dest_path,
       max(modification_time) FILTER (NOT failed) AS last_good_time,
       count(*) AS n_attempts, count(*) FILTER (failed) AS n_failures
FROM (SELECT *, max(modification_time) OVER (PARTITION BY path) AS latest_time FROM attempts)
GROUP BY path, latest_time
