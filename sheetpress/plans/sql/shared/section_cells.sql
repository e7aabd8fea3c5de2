-- Every position of every section's grid; the text of a blank is null.
SELECT p.workbook_id, p.section_no, p.title, p.grid_row::INT AS grid_row,
       p.grid_col::INT AS grid_col, c.text
FROM (
    SELECT *, unnest(generate_series(1, n_cols)) AS grid_col
    FROM (SELECT *, unnest(generate_series(1, n_rows)) AS grid_row FROM job_sections)
) p
LEFT JOIN printed_cells c
       ON c.workbook_id = p.workbook_id AND c.sheet_name = p.sheet_name
      AND c.row_no = p.min_row + p.grid_row - 1 AND c.col_no = p.min_col + p.grid_col - 1
