WITH latest AS (
    SELECT path, count(*) AS n_openings,
           first(workbook_id ORDER BY modification_time DESC, workbook_id DESC) AS workbook_id
    FROM opened_workbooks
    GROUP BY path
), fields AS (
    SELECT workbook_id, label AS field, min(row_no) AS row_no, 2 AS col_no
    FROM main_cells c
    WHERE c.col_no = 1 AND c.row_no BETWEEN 1 AND 18
    GROUP BY workbook_id, label
)
SELECT path, workbook_id, n_openings,
       max(text) FILTER (field = 'experiment') AS experiment,
       max(text) FILTER (field = 'project') AS project,
       max(text) FILTER (field = 'operator') AS operator,
       max(text) FILTER (field = 'instrument') AS instrument,
       max(ts_value) FILTER (field = 'started' AND kind = 'datetime') AS started,
       max(bool_value) FILTER (field = 'approved' AND kind = 'bool') AS approved,
       max(number) FILTER (field = 'temperature') AS temperature
FROM latest
LEFT JOIN fields USING (workbook_id)
LEFT JOIN main_cells USING (workbook_id, row_no, col_no)
GROUP BY ALL
