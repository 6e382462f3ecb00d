-- uses: checked_cells
SELECT workbook_id, tab, row_no, map(list(column_name), list(value)) AS cell, count(reason) = 0 AS is_sound
FROM checked_cells
GROUP BY workbook_id, tab, row_no
