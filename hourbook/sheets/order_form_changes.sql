-- uses: load_order_forms_sheet
WITH old_side AS (
    SELECT order_form_id, list(DISTINCT to_json(form)) AS old_rows FROM sheets_order_forms AS form GROUP BY ALL
), new_side AS (
    SELECT order_form_id, list(DISTINCT to_json(form)) AS new_rows
    FROM (SELECT * EXCLUDE (workbook_id, row_no) FROM load_order_forms_sheet) AS form
    GROUP BY ALL
), compared AS (
    SELECT *, CASE WHEN len(old_rows) > 1 OR len(new_rows) > 1 THEN 'ambiguous' WHEN old_rows IS NULL THEN 'added'
                   WHEN new_rows IS NULL THEN 'removed' WHEN old_rows <> new_rows THEN 'changed' END AS change
    FROM old_side FULL JOIN new_side USING (order_form_id)
)
SELECT order_form_id, change,
       if(change = 'changed',
          [name FOR name IN json_keys(old_rows[1]) IF (old_rows[1] ->> name) IS DISTINCT FROM (new_rows[1] ->> name)],
          []) AS changed_columns
FROM compared
WHERE order_form_id IS NOT NULL AND change IS NOT NULL
