WITH pairs AS (
    SELECT workbook_id,
           lag(workbook_id) OVER (PARTITION BY path ORDER BY modification_time, workbook_id)
               AS previous_id
    FROM opened_workbooks
    QUALIFY previous_id IS NOT NULL
), older AS (
    SELECT p.*, sheet_name, row_no, col_no, kind, text
    FROM pairs p JOIN printed_cells c ON c.workbook_id = p.previous_id
    WHERE kind IS NOT NULL
), newer AS (
    SELECT p.*, sheet_name, row_no, col_no, kind, text
    FROM pairs p JOIN printed_cells c ON c.workbook_id = p.workbook_id
    WHERE kind IS NOT NULL
)
SELECT workbook_id, sheet_name, row_no, col_no, previous_id,
       CASE WHEN older.kind IS NULL THEN 'added' WHEN newer.kind IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       older.text AS old_text, newer.text AS new_text,
       sheet_name = 'Database'
           AND (row_no BETWEEN 1 AND 18 AND col_no BETWEEN 1 AND 2
                OR row_no BETWEEN 8 AND 50 AND col_no BETWEEN 3 AND 6) AS in_layout
FROM older
FULL JOIN newer USING (workbook_id, previous_id, sheet_name, row_no, col_no)
WHERE older.kind IS DISTINCT FROM newer.kind OR older.text IS DISTINCT FROM newer.text
