WITH versions AS (
    SELECT path, modification_time, bool_and(failed) AS failed FROM attempts GROUP BY ALL
)
SELECT bad.path, min(bad.modification_time) AS first_failed,
       max(bad.modification_time) AS last_failed, count(*) AS n_versions,
       good.modification_time AS repaired_at
FROM (FROM versions WHERE failed) bad
ASOF LEFT JOIN (FROM versions WHERE NOT failed) good
     ON good.path = bad.path AND good.modification_time > bad.modification_time
GROUP BY ALL
