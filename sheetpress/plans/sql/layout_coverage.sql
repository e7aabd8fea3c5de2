WITH fates AS (
    SELECT c.workbook_id, c.sheet_name, c.row_no, c.col_no,
           bool_or(c.row_no - s.min_row BETWEEN 0 AND s.n_rows - 1) IS TRUE AS covered,
           bool_or(c.row_no >= s.min_row + s.n_rows) IS TRUE AS below
    FROM printed_cells c
    LEFT JOIN job_sections s
           ON s.workbook_id = c.workbook_id AND s.sheet_name = c.sheet_name
          AND c.col_no BETWEEN s.min_col AND s.min_col + s.n_cols - 1
    WHERE c.kind IS NOT NULL
    GROUP BY ALL
)
SELECT w.workbook_id,
       count(*) FILTER (f.sheet_name = w.sheet_name) AS n_values,
       count(*) FILTER (covered) AS n_covered,
       count(*) FILTER (below AND NOT covered) AS n_cut_below,
       n_values - n_covered - n_cut_below AS n_elsewhere,
       count(*) FILTER (f.sheet_name <> w.sheet_name) AS n_other_sheets
FROM wanted_sheets w
LEFT JOIN fates f USING (workbook_id)
WHERE has_sheet
GROUP BY w.workbook_id
