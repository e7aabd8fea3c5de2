SELECT volume, window_start, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       n_rows >= 5 AND n_failed > n_rows / 2 AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, modification_time) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM attempts
)
GROUP BY volume, window_start
HAVING n_failed > 0
