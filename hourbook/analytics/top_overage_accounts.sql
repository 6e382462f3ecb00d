-- uses: billing_report
WITH sums AS (
    SELECT date_trunc('quarter', month)::DATE AS quarter, account_id, sum(overage_revenue) AS paid,
           count(DISTINCT month) FILTER (overage_revenue > 0) AS months_over
    FROM billing_report
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT quarter, row_number() OVER (PARTITION BY quarter ORDER BY paid DESC, account_id)::INTEGER AS rank,
       account_id, paid::DECIMAL(28, 4) AS overage_revenue, months_over,
       paid / sum(paid) OVER (PARTITION BY quarter) AS share
FROM sums
WHERE paid > 0
QUALIFY rank <= 10
