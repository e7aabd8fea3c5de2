SELECT *, count(*) OVER (PARTITION BY dest_path) AS n_sharing
FROM (
    SELECT path, md5(modification_time::VARCHAR || '|' || path) AS id,
           regexp_replace(path, '^file:/*', '/') AS local_path,
           '/out/' || regexp_extract(path, '([^/]*)\.xls[xm]?$', 1) || '.pdf' AS dest_path
    FROM landing_files
    WHERE regexp_matches(path, '\.xls[xm]?$') AND NOT regexp_matches(path, '(^|/)[._]')
      AND length > 0
)
