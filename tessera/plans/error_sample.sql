-- Per failing run, its first ten ERROR lines (redacted) as a JSON array.
SELECT run_id, to_json(list(struct_pack(log_id := log_id, message := m) ORDER BY log_id)) AS sample
FROM (
  SELECT run_id, log_id,
         CASE WHEN length(r) > 10000 THEN left(r, 9985) || '... (truncated)' ELSE r END AS m,
         row_number() OVER (PARTITION BY run_id ORDER BY log_id) AS n
  FROM (SELECT *, translate(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(message, 'password=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'secret=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'token=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), 'api[_-]?key=[^ \t\n\x0B\f\r]*', '[REDACTED]', 'g'), '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{2,}\b', '[REDACTED]', 'g'), '\b[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}\b', '[REDACTED]', 'g'), chr(13) || chr(10) || chr(9), '   ') AS r FROM run_log WHERE level = 'ERROR' AND run_id IS NOT NULL)
)
WHERE n <= 10
GROUP BY run_id
