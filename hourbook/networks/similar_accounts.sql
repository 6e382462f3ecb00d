-- uses: account_testers
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS testers FROM account_testers QUALIFY testers >= 5
)
SELECT one.account_id, other.account_id AS other_account_id, count(*) AS shared_testers,
       count(*) / (one.testers + other.testers - count(*)) AS similarity
FROM sized AS one JOIN sized AS other USING (user_id)
WHERE one.account_id < other.account_id
GROUP BY one.account_id, other.account_id, one.testers, other.testers
HAVING similarity >= 0.5
