-- Every stored cell with its text, label and number. A blank has a null kind and text.
SELECT workbook_id, sheet_name, row_no, col_no, text, ts_value, bool_value,
       CASE WHEN text IS NOT NULL THEN kind END AS kind,
       lower(trim(coalesce(text, ''), ' :')) AS label,
       CASE WHEN kind = 'int' THEN int_value::DOUBLE
            WHEN kind = 'float' AND isfinite(float_value) THEN float_value END AS number
FROM (
    SELECT *,
           (span_micros % 86400000000 + 86400000000) % 86400000000 AS day_micros,
           (span_micros::HUGEINT - day_micros) // 86400000000 AS n_days,
           CASE kind
               WHEN 'string' THEN string_value
               WHEN 'error' THEN string_value
               WHEN 'int' THEN int_value::VARCHAR
               WHEN 'float' THEN replace(float_value::VARCHAR, '-nan', 'nan')
               WHEN 'bool' THEN CASE bool_value WHEN true THEN 'True' WHEN false THEN 'False' END
               WHEN 'datetime' THEN
                   replace(strftime(ts_value, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
               WHEN 'time' THEN
                   replace(strftime(make_timestamp(day_micros), '%H:%M:%S.%f'), '.000000', '')
               WHEN 'duration' THEN
                   CASE abs(n_days) WHEN 0 THEN '' WHEN 1 THEN n_days || ' day, '
                        ELSE n_days || ' days, ' END
                   || replace(strftime(make_timestamp(day_micros), '%-H:%M:%S.%f'), '.000000', '')
           END AS text
    FROM sheet_cells
)
