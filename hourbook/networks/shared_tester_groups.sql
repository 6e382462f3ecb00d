-- uses: account_testers
WITH RECURSIVE regulars AS (
    SELECT account_id, user_id FROM account_testers WHERE tasks >= 5
), reached AS (
    SELECT account_id AS origin, account_id FROM regulars
    UNION
    SELECT origin, other.account_id
    FROM reached JOIN regulars USING (account_id) JOIN regulars AS other USING (user_id)
)
SELECT origin AS account_id, min(reached.account_id) AS group_id,
       count(DISTINCT reached.account_id) AS group_accounts, count(DISTINCT user_id) AS group_testers
FROM reached JOIN regulars USING (account_id)
GROUP BY origin
