WITH headers AS (
    SELECT workbook_id, col_no, coalesce(nullif(label, ''), 'column_' || col_no) AS header
    FROM (SELECT DISTINCT workbook_id, unnest(generate_series(3, 9)) AS col_no FROM sheet_ends)
    LEFT JOIN (FROM main_cells WHERE row_no = 8) USING (workbook_id, col_no)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workbook_id, header ORDER BY col_no) AS occurrence
    FROM headers
)
SELECT workbook_id, row_no, col_no, header, occurrence::INT AS occurrence, kind,
       text AS value_text, number AS number_value
FROM main_cells
JOIN numbered USING (workbook_id, col_no)
WHERE row_no BETWEEN 9 AND 50 AND kind IS NOT NULL
