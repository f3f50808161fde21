-- Replaying every changelog onto image 1 gives the current image.
SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history
WHERE version = (SELECT version FROM table_commits WHERE table_name = 'members'
                 ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC LIMIT 1)
