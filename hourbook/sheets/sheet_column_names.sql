-- uses: sheet_header_regions
WITH named AS (
    SELECT workbook_id, tab, col_no, value AS header,
           trim(regexp_replace(replace(lower(value), 'inlcuded', 'included'), '[^a-z0-9]+', '_', 'g'), '_') AS bare,
           nullif(if(regexp_matches(bare, '^[0-9]'), 'col_', '') || bare, '') AS column_name
    FROM sheet_cells JOIN sheet_header_regions USING (workbook_id, tab)
    WHERE row_no = header_row AND col_no BETWEEN start_col AND end_col
)
SELECT * EXCLUDE (bare),
       CASE WHEN column_name IS NULL THEN 'empty_name'
            WHEN count(*) OVER (PARTITION BY workbook_id, tab, column_name) > 1 THEN 'repeated_name' END AS problem
FROM named
