-- ERROR lines as redacted error-log records.
SELECT log_id, coalesce(source, 'UNKNOWN') AS source, coalesce(step, 'UNKNOWN') AS step,
       to_json(struct_pack(log_id := log_id, run_id := run_id, step := step)) AS row,
       logged_at AS dt,
       replace(CASE WHEN length(r) > 10000 THEN left(r, 9985) || '... (truncated)' ELSE r END, chr(10), '\n') AS error
FROM (SELECT *, translate(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(message, 'password=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'secret=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'token=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'api[_-]?key=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}\b', '[REDACTED]', 'g'), '\b[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}\b', '[REDACTED]', 'g'), chr(13) || chr(10) || chr(9), '   ') AS r FROM run_log WHERE level = 'ERROR')
