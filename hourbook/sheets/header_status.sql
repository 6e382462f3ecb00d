-- uses: sheet_column_names declared_columns
SELECT workbook_id, tab,
       coalesce(min(problem), if(count(position) < any_value(declared), 'missing_column', 'loaded')) AS status
FROM sheet_column_names
LEFT JOIN declared_columns USING (tab, column_name)
JOIN (SELECT tab, count(*) AS declared FROM declared_columns GROUP BY tab) USING (tab)
GROUP BY workbook_id, tab
