-- uses: sheet_header_regions sheet_column_names declared_columns
WITH found AS (
    SELECT workbook_id, tab, column_name, min(col_no - start_col + 1) AS found_position, count(*) AS times
    FROM sheet_column_names JOIN sheet_header_regions USING (workbook_id, tab)
    WHERE column_name IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT workbook_id, tab, column_name, position AS declared_position
    FROM sheet_header_regions JOIN declared_columns USING (tab)
    WHERE header_row IS NOT NULL
)
SELECT workbook_id, tab, column_name,
       CASE WHEN times IS NULL THEN 'missing' WHEN times > 1 THEN 'repeated'
            WHEN declared_position IS NULL THEN 'extra'
            WHEN declared_position <> found_position THEN 'moved' END AS drift,
       declared_position, found_position
FROM found FULL JOIN expected USING (workbook_id, tab, column_name)
WHERE drift IS NOT NULL
