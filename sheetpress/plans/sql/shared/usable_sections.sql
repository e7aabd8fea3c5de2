-- The configured sections whose bounds make a rectangle.
SELECT * FROM layout_sections
WHERE 1 <= min_row AND min_row <= max_row AND 1 <= min_col AND min_col <= max_col
