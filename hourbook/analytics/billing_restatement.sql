-- uses: stated=account_month_revenue sheets_order_forms=load_order_forms_sheet restated=account_month_revenue
SELECT account_id, month, sum(was)::DECIMAL(28, 4) AS old_revenue, sum(becomes)::DECIMAL(28, 4) AS new_revenue,
       sum(becomes - was)::DECIMAL(28, 4) AS difference
FROM (SELECT account_id, month, earned AS was, 0 AS becomes FROM stated
      UNION ALL
      SELECT account_id, month, 0, earned FROM restated)
GROUP BY account_id, month
HAVING difference <> 0
