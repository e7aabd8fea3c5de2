-- Each workbook with the sheet and the layout that its job asks for.
SELECT w.*, j.layout_id,
       coalesce(nullif(j.worksheet_name, ''), 'Database') AS sheet_name,
       list_contains(w.sheet_names, sheet_name) IS TRUE AS has_sheet
FROM opened_workbooks w
LEFT JOIN job_settings j ON j.job_id = w.job_id
