-- uses: checked_rows
WITH texts AS (
    SELECT workbook_id, row_no, unnest(from_json(to_json(cell), '{
        "account_id": "text", "order_form_id": "text", "start_date": "text", "end_date": "text",
        "lookup_months": "text", "type": "text", "hours_usage": "text",
        "type_x_hours_included": "text", "type_x_hourly_rate": "text", "type_x_overage_fee": "text",
        "type_1_hours_included": "text", "type_1_rate": "text", "type_1_overage_fee": "text",
        "type_3_hours_included": "text", "type_5_hours_included": "text",
        "type_2_hours_included": "text", "type_2_rate": "text", "type_2_overage_fee": "text",
        "type_4_hours_included": "text", "type_4_rate": "text", "type_3_overage_fee": "text"}'))
    FROM checked_rows
    WHERE tab = 'Order Form' AND is_sound
)
SELECT workbook_id, row_no, try_cast(COLUMNS('^(account|order_form)_id$') AS BIGINT),
       try_cast(COLUMNS('_date$') AS DATE), lookup_months, type, hours_usage,
       try_cast(COLUMNS('^type_') AS DECIMAL(10, 2))
FROM texts
