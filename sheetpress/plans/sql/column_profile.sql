WITH main_kinds AS (
    SELECT sheet_name, col_no, first(kind ORDER BY n DESC, kind) AS main_kind
    FROM (SELECT sheet_name, col_no, kind, count(*) AS n FROM printed_cells GROUP BY ALL)
    WHERE kind IS NOT NULL
    GROUP BY ALL
)
SELECT sheet_name, col_no, count(DISTINCT workbook_id) AS n_workbooks, count(*) AS n_stored,
       count(*) FILTER (kind IS NULL) AS n_blank, main_kind,
       count(*) FILTER (kind <> main_kind) AS n_other_kind,
       min(number) AS min_number, max(number) AS max_number,
       max(length(coalesce(text, '')))::INT AS max_text_length
FROM printed_cells
LEFT JOIN main_kinds USING (sheet_name, col_no)
GROUP BY sheet_name, col_no, main_kind
