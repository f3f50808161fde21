-- Members as of 2025-08-01: the version with the latest commit at or before that time.
SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history
WHERE version = (SELECT version FROM table_commits
                 WHERE table_name = 'members' AND committed_at <= TIMESTAMP '2025-08-01 00:00:00'
                 ORDER BY committed_at DESC, version DESC LIMIT 1)
