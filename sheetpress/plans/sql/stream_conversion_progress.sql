WITH versions AS (
    SELECT path, modification_time, min(seen_at)::DATE AS seen_date
    FROM workbook_arrivals
    GROUP BY ALL
), outcomes AS (
    SELECT path, modification_time, bool_and(failed) AS failed FROM attempts GROUP BY ALL
)
SELECT split_part(path, '/', 5) AS volume, seen_date,
       count(*) FILTER (NOT failed) AS n_converted, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (failed IS NULL) AS n_waiting
FROM versions
LEFT JOIN outcomes USING (path, modification_time)
GROUP BY ALL
