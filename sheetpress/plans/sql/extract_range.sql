WITH positions AS (
    SELECT workbook_id, row_no::INT AS row_no, col_no::INT AS col_no
    FROM sheet_ends,
         generate_series(8, least(50, last_row)) AS r(row_no),
         generate_series(3, 9) AS c(col_no)
    WHERE sheet_name = 'Database'
)
SELECT workbook_id, row_no, col_no, kind, coalesce(text, '') AS cell_text
FROM positions
LEFT JOIN main_cells USING (workbook_id, row_no, col_no)
