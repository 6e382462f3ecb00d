-- uses: response_device_lists
SELECT DISTINCT id AS task_id, foreign_key AS response_id, devices, device_count
FROM mysql_project_tasks JOIN response_device_lists ON task_list_response_id = foreign_key
WHERE foreign_key_type = 'task_list_response' AND device_count > 0
