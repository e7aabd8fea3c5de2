WITH problems AS (
    SELECT layout_id, section_no,
           CASE WHEN min_row IS NULL OR max_row IS NULL OR min_col IS NULL OR max_col IS NULL
                    THEN 'missing_bound'
                WHEN min_row < 1 OR max_row < min_row OR min_col < 1 OR max_col < min_col
                    THEN 'bad_bounds'
                WHEN EXISTS (
                    FROM usable_sections o
                    WHERE o.layout_id = s.layout_id AND o.section_no <> s.section_no
                      AND greatest(o.min_row, s.min_row) <= least(o.max_row, s.max_row)
                      AND greatest(o.min_col, s.min_col) <= least(o.max_col, s.max_col)
                ) THEN 'overlap' END AS problem
    FROM layout_sections s
), filled AS (
    SELECT workbook_id, section_no, count(text) AS n_values FROM section_cells GROUP BY ALL
), counts AS (
    SELECT job_id, section_no, count(workbook_id) AS n_workbooks,
           count(*) FILTER (n_rows = 0) AS n_no_rows, count(*) FILTER (n_values = 0) AS n_all_blank
    FROM job_settings
    JOIN usable_sections USING (layout_id)
    LEFT JOIN job_sections USING (job_id, section_no)
    LEFT JOIN filled USING (workbook_id, section_no)
    GROUP BY ALL
)
SELECT job_id, section_no, problem, n_workbooks, n_no_rows, n_all_blank
FROM job_settings
JOIN problems USING (layout_id)
LEFT JOIN counts USING (job_id, section_no)
