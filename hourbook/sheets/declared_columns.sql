-- The columns of the two stored sheet tables, with the tab that fills each.
WITH described AS (
    SELECT 'Users' AS tab, 'sheets_users' AS table_name, column_name, column_type,
           row_number() OVER ()::INTEGER AS position
    FROM (DESCRIBE main.sheets_users)
    UNION ALL
    SELECT 'Order Form', 'sheets_order_forms', column_name, column_type, row_number() OVER ()::INTEGER
    FROM (DESCRIBE main.sheets_order_forms)
)
SELECT *, CASE WHEN column_name = 'user_country' THEN 1000 WHEN column_name = 'lookup_months' THEN 1024
               WHEN column_type = 'VARCHAR' THEN 100 END AS max_length
FROM described
