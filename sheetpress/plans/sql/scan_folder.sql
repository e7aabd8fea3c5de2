SELECT path, modification_time, length, md5(content) AS content_md5
FROM (FROM later_files UNION ALL FROM landing_files ANTI JOIN later_files USING (path))
WHERE length > 0 AND NOT regexp_matches(path, '/[._]')
