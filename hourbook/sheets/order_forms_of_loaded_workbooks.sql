-- uses: load_order_forms_sheet header_status
SELECT *
FROM load_order_forms_sheet
WHERE workbook_id IN (SELECT workbook_id FROM header_status WHERE tab = 'Users' AND status = 'loaded')
