-- uses: sheet_header_regions header_status checked_rows
WITH outcomes AS (
    SELECT workbook_id, tab,
           CASE WHEN tab = 'Order Form' AND workbook_id NOT IN (
                    SELECT workbook_id FROM header_status WHERE tab = 'Users' AND status = 'loaded') THEN 'skipped'
                ELSE ifnull(status, 'no_header') END AS status
    FROM sheet_header_regions LEFT JOIN header_status USING (workbook_id, tab)
)
SELECT workbook_id, tab, if(tab = 'Users', 'sheets_users', 'sheets_order_forms') AS target_table, status,
       count(*) FILTER (status = 'loaded' AND is_sound) AS rows_loaded,
       count(*) FILTER (status = 'loaded' AND NOT is_sound) AS rows_rejected
FROM outcomes LEFT JOIN checked_rows USING (workbook_id, tab)
GROUP BY workbook_id, tab, status
