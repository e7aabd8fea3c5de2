SELECT DISTINCT path,
       CASE WHEN regexp_matches(path, '\.[^/]*$') THEN split_part(path, '.', -1) END AS ending,
       regexp_matches(path, '\.xls[xm]?$') AS accepted,
       CASE WHEN accepted AND regexp_matches(path, '(^|/)~\$[^/]*$') THEN 'lock_file'
            WHEN ending = 'xls' THEN 'legacy_format'
            WHEN NOT accepted AND regexp_matches(path, '\.[xX][lL][sS][xXmM]?$') THEN 'wrong_case'
       END AS warning
FROM file_arrivals
