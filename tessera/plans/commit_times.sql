-- Commit times as timestamp, text and millisecond bound.
SELECT table_name, version, committed_at, strftime(committed_at, '%Y-%m-%d %H:%M:%S') AS committed_text,
       (CAST(epoch(date_trunc('second', committed_at)) AS BIGINT) + 1) * 1000 AS bound_ms
FROM table_commits
