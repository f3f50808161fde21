-- Times, line counts, failed steps and first redacted error per job run.
WITH redacted AS ({{tessera.plans:redact_text}}),
firsts AS (SELECT run_id, log_id FROM run_log WHERE level = 'ERROR'
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) = 1),
runs AS (SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS lines,
                count(*) FILTER (level = 'ERROR') AS errors, count(*) FILTER (level = 'WARNING') AS warnings,
                coalesce(list_sort(list(DISTINCT step) FILTER (level = 'ERROR' AND step IS NOT NULL)), []) AS failed_steps
         FROM run_log GROUP BY run_id)
SELECT r.*, m.message AS first_error
FROM runs r LEFT JOIN firsts f ON f.run_id IS NOT DISTINCT FROM r.run_id LEFT JOIN redacted m ON m.log_id = f.log_id
