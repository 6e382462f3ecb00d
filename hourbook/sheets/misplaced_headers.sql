-- uses: declared_columns sheet_header_regions header_status
WITH named AS (
    SELECT workbook_id, tab AS found_tab, row_no, col_no,
           trim(regexp_replace(replace(lower(value), 'inlcuded', 'included'), '[^a-z0-9]+', '_', 'g'), '_') AS name
    FROM sheet_cells
), recognised AS (
    SELECT workbook_id, tab, found_tab, row_no, min(col_no) AS first_col, max(col_no) AS last_col,
           count(DISTINCT name)::INTEGER AS columns_named
    FROM named
    JOIN (SELECT *, count(*) OVER (PARTITION BY tab) AS declared FROM declared_columns)
      ON column_name = name AND lower(tab) = lower(trim(found_tab, ' '))
    GROUP BY workbook_id, tab, found_tab, row_no, declared
    HAVING 2 * columns_named > declared
    QUALIFY row_number() OVER (
        PARTITION BY workbook_id, tab ORDER BY found_tab <> tab, columns_named DESC, found_tab, row_no) = 1
)
SELECT workbook_id, tab,
       CASE WHEN found_tab <> tab THEN 'tab_misnamed'
            WHEN row_no > 100 THEN 'too_far_down'
            WHEN last_col > 26 THEN 'too_far_right'
            WHEN header_row IS NULL THEN 'first_header_respelt'
            WHEN header_row <> row_no THEN 'other_row_taken'
            WHEN first_col < start_col THEN 'columns_before_first_header'
            WHEN last_col > end_col THEN 'gap' END AS cause,
       found_tab, row_no, first_col, last_col, columns_named
FROM recognised
LEFT JOIN sheet_header_regions USING (workbook_id, tab)
LEFT JOIN header_status USING (workbook_id, tab)
WHERE status IS DISTINCT FROM 'loaded' AND cause IS NOT NULL
