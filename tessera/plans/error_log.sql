-- ERROR lines in the five-column error-log layout.
SELECT coalesce(source, 'UNKNOWN') AS source, coalesce(step, 'UNKNOWN') AS step,
       to_json(struct_pack(log_id := log_id)) AS row, logged_at AS dt,
       replace(message, chr(10), '\n') AS error
FROM run_log WHERE level = 'ERROR'
