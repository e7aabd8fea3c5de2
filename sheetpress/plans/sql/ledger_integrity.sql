SELECT path, modification_time, sum(n_copies)::BIGINT AS n_rows,
       sum(n_copies - 1)::BIGINT AS n_replays, count(DISTINCT failed) = 2 AS mixed_outcome,
       sum(if(id = file_id, 0, n_copies))::BIGINT AS n_wrong_ids
FROM (SELECT *, count(*) AS n_copies FROM attempts GROUP BY ALL)
GROUP BY path, modification_time
HAVING n_rows > 1 OR n_wrong_ids > 0
