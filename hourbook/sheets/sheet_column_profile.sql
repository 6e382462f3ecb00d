-- uses: recognised_cells
SELECT tab, column_name, count(DISTINCT workbook_id) AS workbooks, count(*) AS cells, count(value) AS filled,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
       CASE WHEN filled = 0 THEN 'string'
            WHEN count(*) FILTER (is_integer) >= 0.95 * filled THEN 'bigint'
            WHEN count(*) FILTER (is_decimal) >= 0.95 * filled THEN 'decimal'
            WHEN count(*) FILTER (is_date) >= 0.95 * filled THEN 'date'
            ELSE 'string' END AS suggested_type
FROM recognised_cells
GROUP BY tab, column_name
