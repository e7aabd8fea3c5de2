SELECT workbook_id, sheet_name, row_no, col_no, coalesce(text, '') AS cell_text
FROM printed_cells
