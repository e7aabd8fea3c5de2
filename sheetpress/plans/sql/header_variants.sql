WITH header_rows AS (
    SELECT workbook_id, job_id, modification_time,
           string_agg(coalesce(label, ''), '|' ORDER BY col_no) AS headers
    FROM (SELECT *, unnest(generate_series(3, 9)) AS col_no FROM opened_workbooks)
    LEFT JOIN (FROM main_cells WHERE row_no = 8) USING (workbook_id, col_no)
    WHERE list_contains(sheet_names, 'Database')
    GROUP BY ALL
)
SELECT headers, count(*) AS n_workbooks, count(DISTINCT job_id) AS n_jobs,
       min(modification_time) AS first_modified, max(modification_time) AS last_modified,
       rank() OVER (ORDER BY count(*) DESC) AS popularity
FROM header_rows
GROUP BY headers
