-- uses: load_order_forms_sheet
SELECT * FROM load_order_forms_sheet
