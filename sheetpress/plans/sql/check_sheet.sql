SELECT workbook_id, path, sheet_name AS wanted_sheet,
       coalesce(array_to_string(sheet_names, ', '), '') AS available_sheets,
       list_filter(sheet_names,
                   lambda name: lower(trim(name, ' ')) = lower(trim(sheet_name, ' ')))[1]
           AS near_match
FROM wanted_sheets
WHERE NOT has_sheet
