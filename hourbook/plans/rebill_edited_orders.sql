-- uses: sheets_order_forms=order_forms_after_edits billing_report
SELECT * FROM billing_report
