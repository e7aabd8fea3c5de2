WITH places AS (
    SELECT workbook_id,
           min(col_no) FILTER (row_no = 8 AND col_no BETWEEN 3 AND 9 AND label = 'reading')
               AS reading_col,
           min(col_no) FILTER (row_no = 8 AND col_no BETWEEN 3 AND 9 AND label = 'unit')
               AS unit_col,
           min(row_no) FILTER (col_no = 1 AND row_no BETWEEN 1 AND 18 AND label = 'instrument')
               AS instrument_row
    FROM main_cells
    GROUP BY ALL
)
SELECT coalesce(i.label, '') AS instrument, coalesce(u.text, '') AS unit,
       count(DISTINCT p.workbook_id) AS n_workbooks, count(*) AS n_readings,
       avg(r.number) AS mean_reading, stddev_samp(r.number) AS stddev_reading,
       min(r.number) AS min_reading, max(r.number) AS max_reading
FROM places p
JOIN main_cells r ON r.workbook_id = p.workbook_id AND r.col_no = p.reading_col
LEFT JOIN main_cells u
       ON u.workbook_id = p.workbook_id AND u.row_no = r.row_no AND u.col_no = p.unit_col
LEFT JOIN main_cells i
       ON i.workbook_id = p.workbook_id AND i.row_no = p.instrument_row AND i.col_no = 2
WHERE r.row_no BETWEEN 9 AND 50 AND r.number IS NOT NULL
GROUP BY ALL
