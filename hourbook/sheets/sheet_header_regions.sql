-- uses: filled_cells
WITH wanted AS (
    SELECT workbook_id, unnest(['Users', 'Order Form']) AS tab, unnest(['ID', 'Account ID']) AS value
    FROM (SELECT DISTINCT workbook_id FROM sheet_cells)
), searched AS (
    SELECT *, col_no - row_number() OVER (PARTITION BY workbook_id, tab, row_no ORDER BY col_no) AS stretch
    FROM filled_cells
    WHERE row_no BETWEEN 1 AND 100 AND col_no BETWEEN 1 AND 26
), extended AS (
    SELECT *, max(col_no) OVER (PARTITION BY workbook_id, tab, row_no, stretch) AS end_col FROM searched
)
SELECT workbook_id, tab, row_no AS header_row, col_no AS start_col, end_col
FROM wanted LEFT JOIN extended USING (workbook_id, tab, value)
QUALIFY row_number() OVER (PARTITION BY workbook_id, tab ORDER BY row_no, col_no) = 1
