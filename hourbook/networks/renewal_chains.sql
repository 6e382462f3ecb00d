WITH RECURSIVE terms AS (
    SELECT account_id, order_form_id, min(start_date) AS first_day, max(end_date) AS last_day
    FROM sheets_order_forms
    WHERE account_id IS NOT NULL AND order_form_id IS NOT NULL
    GROUP BY ALL
    HAVING first_day <= last_day
), reached AS (
    SELECT order_form_id AS origin, * FROM terms
    UNION
    SELECT origin, terms.*
    FROM reached JOIN terms ON terms.account_id = reached.account_id
    WHERE terms.first_day = reached.last_day + 1 OR reached.first_day = terms.last_day + 1
)
SELECT account_id, origin AS order_form_id, min(reached.order_form_id) AS chain_id, count(*) AS chain_forms,
       min(first_day) AS chain_start, max(last_day) AS chain_end
FROM reached
GROUP BY account_id, origin
