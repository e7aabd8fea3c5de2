WITH outputs AS (
    SELECT dest_path, volume, path, modification_time
    FROM attempts
    WHERE NOT failed
    GROUP BY dest_path, volume, path, modification_time
    QUALIFY count(*) OVER (PARTITION BY dest_path) = 1
), waits AS (
    SELECT o.dest_path, o.volume,
           max(date_diff('microsecond', a.seen_at, f.modification_time)) / 1e6 AS seconds
    FROM outputs o
    JOIN file_arrivals a USING (path, modification_time)
    JOIN output_listing f ON f.path = 'file:' || o.dest_path
    GROUP BY ALL
)
SELECT volume, n_files, sorted[ceil(n_files * 50 / 100)::BIGINT] AS p50_seconds,
       sorted[ceil(n_files * 95 / 100)::BIGINT] AS p95_seconds, sorted[-1] AS max_seconds
FROM (
    SELECT volume, count(*) AS n_files, list(seconds ORDER BY seconds) AS sorted
    FROM waits
    GROUP BY ALL
)
