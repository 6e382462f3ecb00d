-- uses: filled_cells sheet_header_regions sheet_column_names header_status
WITH records AS (
    SELECT DISTINCT workbook_id, tab, row_no, status
    FROM filled_cells
    JOIN sheet_header_regions USING (workbook_id, tab)
    JOIN header_status USING (workbook_id, tab)
    WHERE status IN ('loaded', 'missing_column') AND row_no > header_row AND col_no BETWEEN start_col AND end_col
)
SELECT workbook_id, tab, status, row_no, col_no, column_name, value
FROM records
JOIN sheet_column_names USING (workbook_id, tab)
LEFT JOIN filled_cells USING (workbook_id, tab, row_no, col_no)
