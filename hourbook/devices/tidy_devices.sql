-- Device rows with outer spaces removed and ASCII capitals lowered.
SELECT task_list_response_id AS response_id,
       translate(trim(description, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device
FROM mysql_task_list_response_devices
WHERE device <> ''
