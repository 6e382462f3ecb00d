SELECT task_list_response_id, string_agg(description, ', ' ORDER BY description) AS devices,
       count(description) AS device_count
FROM (SELECT DISTINCT * FROM mysql_task_list_response_devices)
GROUP BY ALL
