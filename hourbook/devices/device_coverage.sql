-- uses: tidy_devices
WITH answered AS (
    SELECT account_id, foreign_key AS response_id, count(*) OVER (PARTITION BY account_id) AS all_responses
    FROM mysql_project_tasks
    WHERE account_id IS NOT NULL AND foreign_key_type = 'task_list_response'
      AND foreign_key IN (SELECT id FROM mysql_task_list_responses)
    GROUP BY account_id, foreign_key
), counted AS (
    SELECT account_id, device, count(DISTINCT response_id) AS responses, responses / all_responses AS share
    FROM answered JOIN tidy_devices USING (response_id)
    GROUP BY account_id, device, all_responses
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY responses DESC, device)::INTEGER AS rank,
       device, responses, share
FROM counted
QUALIFY rank <= 5
