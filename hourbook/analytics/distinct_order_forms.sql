SELECT DISTINCT * FROM main.sheets_order_forms
