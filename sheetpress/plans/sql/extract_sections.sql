SELECT workbook_id, section_no, grid_row, grid_col, title, coalesce(text, '') AS cell_text
FROM section_cells
