SELECT CASE grouping(volume, modified_date) WHEN 0 THEN 'day' WHEN 1 THEN 'volume' ELSE 'total' END
           AS grain,
       volume, modified_date, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       sum(length)::BIGINT AS total_bytes, n_failed / n_rows AS failure_rate
FROM (SELECT *, modification_time::DATE AS modified_date FROM attempts)
GROUP BY ROLLUP (volume, modified_date)
HAVING n_rows > 0
