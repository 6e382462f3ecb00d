-- uses: hours_used sheets_order_forms=distinct_order_forms orders_monthly
WITH stacked AS (
    SELECT account_id, order_month AS month, order_type, hours_included_monthly AS size, ifnull(rate, 0) AS price,
           if(hours_usage = 'Monthly', overage_fee, NULL) AS fee,
           sum(size) OVER (PARTITION BY account_id, order_month, order_type ORDER BY price ROWS UNBOUNDED PRECEDING)
               - size AS cheaper
    FROM orders_monthly
    WHERE account_id IS NOT NULL AND hours_included_monthly > 0
)
SELECT account_id, month, order_type, ifnull(sum(size), 0)::DECIMAL(20, 2) AS hours_included,
       ifnull(max(used), 0)::DECIMAL(20, 2) AS hours_delivered,
       greatest(hours_delivered - hours_included, 0)::DECIMAL(20, 2) AS overage_hours,
       ifnull(sum(least(greatest(used - cheaper, 0), size) * price), 0)::DECIMAL(28, 4) AS included_revenue,
       ifnull(overage_hours * min(fee), 0)::DECIMAL(28, 4) AS overage_revenue
FROM stacked FULL JOIN hours_used USING (account_id, month, order_type)
GROUP BY account_id, month, order_type
