SELECT dest_path, count(DISTINCT path) AS n_sources, count(*) AS n_writes,
       first(path ORDER BY modification_time DESC, path DESC) AS newest_path,
       max(modification_time) AS newest_time
FROM conversion_ledger
WHERE dest_path IS NOT NULL
GROUP BY dest_path
HAVING n_sources > 1
