-- uses: order_lines
WITH highest AS (
    SELECT account_id, order_type, start_date, max(rate) AS rate
    FROM order_lines
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND rate IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(start_date) OVER by_start AS previous_start_date, lag(rate) OVER by_start AS previous_rate,
       (rate - previous_rate) / nullif(previous_rate, 0) AS relative_change
FROM highest
WINDOW by_start AS (PARTITION BY account_id, order_type ORDER BY start_date)
QUALIFY rate <> previous_rate
