SELECT dest_path, if(f.path IS NULL, 'missing', 'empty') AS problem, count(*) AS n_ledger_rows,
       f.length AS pdf_length
FROM conversion_ledger
LEFT JOIN output_listing f ON f.path = 'file:' || dest_path
WHERE dest_path IS NOT NULL AND coalesce(f.length, 0) = 0
GROUP BY ALL
UNION ALL
SELECT f.path[6:], 'orphan', 0, f.length
FROM output_listing f
ANTI JOIN conversion_ledger ON f.path = 'file:' || dest_path
WHERE f.path LIKE 'file:%.pdf'
