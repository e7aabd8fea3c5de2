SELECT a.workbook_id, a.row_no, a.label,
       row_number() OVER (PARTITION BY a.workbook_id, a.label ORDER BY a.row_no)::INT AS occurrence,
       b.kind, b.text AS value_text
FROM main_cells a
LEFT JOIN (FROM main_cells WHERE col_no = 2) b USING (workbook_id, row_no)
WHERE a.col_no = 1 AND a.row_no BETWEEN 1 AND 18 AND a.label <> ''
