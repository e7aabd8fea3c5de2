WITH labels AS (
    SELECT workbook_id, job_id, row_no, col_no, label
    FROM printed_cells JOIN wanted_sheets USING (workbook_id, sheet_name)
    WHERE has_sheet AND kind = 'string' AND label != ''
), parts AS (
    SELECT w.workbook_id, w.job_id, w.sheet_name, s.*,
           count(*) OVER (PARTITION BY w.job_id, s.section_no) AS n_workbooks
    FROM wanted_sheets w
    JOIN (
        SELECT * FROM usable_sections
        UNION ALL BY NAME
        SELECT 1 AS section_no, 1 AS min_row, 20 AS max_row, 1 AS min_col, 5 AS max_col
    ) s ON s.layout_id IS NOT DISTINCT FROM w.layout_id
    WHERE w.has_sheet
), landmarks AS (
    SELECT p.job_id, section_no, row_no, col_no, label
    FROM parts p JOIN labels USING (workbook_id)
    WHERE row_no BETWEEN min_row AND max_row AND col_no BETWEEN min_col AND max_col
    GROUP BY ALL HAVING count(*) >= 2 AND 3 * count(*) >= max(n_workbooks)
), measured AS (
    SELECT p.*, (
        SELECT count(*) FROM landmarks m
        WHERE m.job_id IS NOT DISTINCT FROM p.job_id AND m.section_no = p.section_no
    ) AS n_landmarks
    FROM parts p
), fits AS (
    SELECT workbook_id, p.section_no,
           l.row_no - m.row_no AS row_shift, l.col_no - m.col_no AS col_shift
    FROM measured p
    JOIN labels l USING (workbook_id)
    JOIN landmarks m
        ON m.job_id IS NOT DISTINCT FROM p.job_id AND m.section_no = p.section_no
        AND m.label = l.label
    GROUP BY ALL HAVING 2 * count(*) >= max(n_landmarks)
), shortest AS (
    SELECT DISTINCT ON (workbook_id, section_no) * FROM fits
    ORDER BY abs(row_shift) + abs(col_shift), row_shift, col_shift
)
SELECT workbook_id, section_no, n_landmarks, row_shift, col_shift,
       CASE WHEN row_shift IS NOT NULL THEN (
           SELECT count(text) FROM printed_cells c
           WHERE c.workbook_id = p.workbook_id AND c.sheet_name = p.sheet_name
             AND row_no - row_shift BETWEEN min_row AND max_row
             AND col_no - col_shift BETWEEN min_col AND max_col
             AND NOT (row_no BETWEEN min_row AND max_row AND col_no BETWEEN min_col AND max_col)
       ) END AS n_gained
FROM measured p LEFT JOIN shortest USING (workbook_id, section_no)
