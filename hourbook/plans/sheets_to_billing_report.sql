-- uses: sheets_users=load_users_sheet sheets_order_forms=order_forms_of_loaded_workbooks billing_report
SELECT * FROM billing_report
