-- uses: load_order_forms_sheet header_status
WITH refused_rows AS (
    SELECT workbook_id, tab, row_no, try_cast(trim(value) AS BIGINT) AS number
    FROM sheet_cells
    WHERE regexp_full_match(value, ' *-?[0-9]{1,18} *')
      AND workbook_id NOT IN (SELECT workbook_id FROM header_status WHERE tab = 'Order Form' AND status = 'loaded')
), still_shown AS (
    SELECT a.number AS account_id, f.number AS order_form_id
    FROM refused_rows a JOIN refused_rows f USING (workbook_id, tab, row_no)
)
SELECT * EXCLUDE (workbook_id, row_no) FROM load_order_forms_sheet
UNION ALL
SELECT * FROM sheets_order_forms
SEMI JOIN still_shown USING (account_id, order_form_id)
ANTI JOIN load_order_forms_sheet USING (account_id, order_form_id)
