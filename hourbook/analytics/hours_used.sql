-- uses: orderable_tasks
SELECT account_id, month, order_type, greatest(sum(hours), 0) AS used
FROM orderable_tasks
GROUP BY account_id, month, order_type
