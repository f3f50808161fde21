-- Log lines containing any sensitive marker, case-sensitive.
SELECT log_id, message FROM run_log
WHERE contains(message, 'password=') OR contains(message, 'token=') OR contains(message, 'card ')
