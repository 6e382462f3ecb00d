-- uses: orders_monthly
WITH valued AS (
    SELECT account_id, order_month AS month, sum(hours_included_monthly * rate::DECIMAL(20, 2)) AS closing
    FROM orders_monthly
    WHERE account_id IS NOT NULL
    GROUP BY ALL
    HAVING closing > 0
), paired AS (
    SELECT *, month = min(month) OVER (PARTITION BY account_id) AS is_first
    FROM valued
    FULL JOIN (SELECT account_id, (month + INTERVAL 1 MONTH)::DATE AS month, closing AS opening FROM valued)
        USING (account_id, month)
), bridge AS (
    SELECT month, sum(opening) AS opening_value, sum(closing) FILTER (is_first) AS new_value,
           sum(closing) FILTER (opening IS NULL AND NOT is_first) AS returned_value,
           sum(closing - opening) FILTER (closing > opening) AS expansion,
           sum(opening - closing) FILTER (closing < opening) AS contraction,
           sum(opening) FILTER (closing IS NULL) AS churned_value, sum(closing) AS closing_value
    FROM paired
    GROUP BY month
)
SELECT month, ifnull(COLUMNS(* EXCLUDE (month)), 0)::DECIMAL(28, 4) FROM bridge
