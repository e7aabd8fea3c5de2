WITH lines AS (
    SELECT workbook_id, sheet_name, unnest(generate_series(1, least(20, last_row)))::INT AS row_no
    FROM sheet_ends
)
SELECT workbook_id, sheet_name, row_no,
       coalesce(max(text) FILTER (col_no = 1), '') AS col_a,
       coalesce(max(text) FILTER (col_no = 2), '') AS col_b,
       coalesce(max(text) FILTER (col_no = 3), '') AS col_c,
       coalesce(max(text) FILTER (col_no = 4), '') AS col_d,
       coalesce(max(text) FILTER (col_no = 5), '') AS col_e
FROM lines
LEFT JOIN printed_cells USING (workbook_id, sheet_name, row_no)
GROUP BY ALL
