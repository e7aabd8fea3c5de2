SELECT source_volume, date_trunc('hour', seen_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (regexp_matches(path, '\.xls[xm]?$')) AS n_workbooks,
       count(*) FILTER (modification_time < seen_at - INTERVAL 7 DAY) AS n_backdated,
       coalesce(sum(length), 0)::BIGINT AS total_bytes
FROM file_arrivals
GROUP BY ALL
