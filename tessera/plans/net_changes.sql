-- Net multiset changes of members from version 2 to 5.
SELECT *, 'INSERT' AS _change_type, CAST(2 AS INTEGER) AS _change_ordinal, CAST(5 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2))
UNION ALL
SELECT *, 'DELETE' AS _change_type, CAST(2 AS INTEGER) AS _change_ordinal, CAST(5 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5))
