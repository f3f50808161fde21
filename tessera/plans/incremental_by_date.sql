-- Consumer silver_merge: rows of image 5 updated since version 2's commit (whole seconds) minus 2 hours.
SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no
FROM member_history
WHERE version = 5
  AND updated_at >= (SELECT date_trunc('second', committed_at) FROM table_commits
                     WHERE table_name = 'members' AND version = 2) - INTERVAL 2 HOUR
