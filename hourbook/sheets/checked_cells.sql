-- uses: recognised_cells declared_columns
SELECT workbook_id, tab, row_no, column_name, value,
       CASE WHEN length(value) > max_length THEN 'too_long'
            WHEN column_type = 'BIGINT' AND NOT is_integer THEN 'not_integer'
            WHEN column_type = 'DATE' AND NOT is_date THEN 'not_date'
            WHEN column_type LIKE 'DECIMAL%' AND NOT is_decimal THEN 'not_decimal'
            WHEN column_type LIKE 'DECIMAL%'
                 AND regexp_matches(value, '^ *-?0*([1-9][0-9]{8}|99999999\.99[5-9])') THEN 'out_of_range'
       END AS reason
FROM recognised_cells JOIN declared_columns USING (tab, column_name)
WHERE status = 'loaded' AND value IS NOT NULL
