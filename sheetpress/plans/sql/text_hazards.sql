SELECT workbook_id, sheet_name, row_no, col_no,
       regexp_matches(text, '[<>&]') AS has_markup,
       len(list_filter(split(text, ''), lambda c: unicode(c) > 255))::INT AS n_beyond_latin1,
       len(list_filter(split(text, ''), lambda c: unicode(c) BETWEEN 0 AND 31))::INT AS n_control,
       list_max([length(run) FOR run IN regexp_split_to_array(text, '[ \t\n\r]')])::INT
           AS longest_run
FROM printed_cells
WHERE kind = 'string' AND (has_markup OR n_beyond_latin1 > 0 OR n_control > 0 OR longest_run > 80)
