-- uses: record_cells
SELECT workbook_id, tab, row_no, list(column_name ORDER BY col_no) AS column_names,
       list(value ORDER BY col_no) AS cell_values
FROM record_cells
GROUP BY ALL
