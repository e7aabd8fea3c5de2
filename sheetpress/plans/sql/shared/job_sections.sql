-- The sections cut from each workbook that has its job's sheet, with the height of their grids.
SELECT w.workbook_id, w.job_id, w.sheet_name, s.section_no, s.title,
       s.min_row, s.min_col, s.max_col - s.min_col + 1 AS n_cols,
       greatest(least(s.max_row, coalesce(e.last_row, 0)) - s.min_row + 1, 0) AS n_rows,
       s.page_break IS TRUE AND n_rows > 0 AS starts_page
FROM wanted_sheets w
JOIN (
    SELECT * FROM usable_sections
    UNION ALL BY NAME
    SELECT 1 AS section_no, 'Sheet extract' AS title,
           1 AS min_row, 20 AS max_row, 1 AS min_col, 5 AS max_col
) s ON s.layout_id IS NOT DISTINCT FROM w.layout_id
LEFT JOIN sheet_ends e USING (workbook_id, sheet_name)
WHERE w.has_sheet
