WITH newest AS (
    SELECT path, modification_time, min(seen_at) AS waiting_since
    FROM workbook_arrivals
    GROUP BY path, modification_time
    QUALIFY modification_time = max(modification_time) OVER (PARTITION BY path)
)
SELECT path, modification_time,
       CASE WHEN EXISTS (FROM attempts a
                         WHERE a.path = n.path AND a.modification_time = n.modification_time)
                THEN 'failed'
            WHEN EXISTS (FROM attempts a WHERE a.path = n.path) THEN 'stale'
            ELSE 'new' END AS reason,
       waiting_since
FROM newest n
ANTI JOIN (FROM attempts WHERE NOT failed) USING (path, modification_time)
