-- The listed files that have a workbook ending.
SELECT * FROM file_arrivals WHERE regexp_matches(path, '\.xls[xm]?$')
