SELECT account_id, order_form_id, start_date, end_date, lookup_months, hours_usage,
       unnest(['Type X', 'Type 1', 'Type 2', 'Type 3', 'Type 4', 'Type 5']) AS order_type,
       unnest([type_x_hours_included, type_1_hours_included, type_2_hours_included,
               type_3_hours_included, type_4_hours_included, type_5_hours_included]) AS hours_included,
       unnest([type_x_hourly_rate, type_1_rate, type_2_rate, NULL, type_4_rate, NULL]) AS rate,
       unnest([type_x_overage_fee, type_1_overage_fee, type_2_overage_fee, type_3_overage_fee, NULL, NULL])
           AS overage_fee
FROM sheets_order_forms
