-- The printed cells of each workbook's main sheet.
SELECT * FROM printed_cells WHERE sheet_name = 'Database'
