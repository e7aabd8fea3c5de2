-- The highest row with a stored cell on each sheet.
SELECT workbook_id, sheet_name, max(row_no) AS last_row FROM sheet_cells GROUP BY ALL
