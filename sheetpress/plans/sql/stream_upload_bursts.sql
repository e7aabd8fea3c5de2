WITH instants AS (
    SELECT source_volume, seen_at, count(*) AS n_rows, sum(length) AS n_bytes,
           seen_at > lag(seen_at) OVER (PARTITION BY source_volume ORDER BY seen_at)
               + INTERVAL 10 MINUTE AS after_gap
    FROM file_arrivals
    GROUP BY source_volume, seen_at
), numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY source_volume ORDER BY seen_at)
               AS burst
    FROM instants
)
SELECT source_volume, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       sum(n_rows)::BIGINT AS n_rows, coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes
FROM numbered
GROUP BY source_volume, burst
