-- Per-commit multiset changelog of members for versions (2, 5].
SELECT *, 'INSERT' AS _change_type, CAST(0 AS INTEGER) AS _change_ordinal, CAST(3 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 3) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2))
UNION ALL
SELECT *, 'DELETE' AS _change_type, CAST(0 AS INTEGER) AS _change_ordinal, CAST(3 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 3))
UNION ALL
SELECT *, 'INSERT' AS _change_type, CAST(1 AS INTEGER) AS _change_ordinal, CAST(4 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 4) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 3))
UNION ALL
SELECT *, 'DELETE' AS _change_type, CAST(1 AS INTEGER) AS _change_ordinal, CAST(4 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 3) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 4))
UNION ALL
SELECT *, 'INSERT' AS _change_type, CAST(2 AS INTEGER) AS _change_ordinal, CAST(5 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 4))
UNION ALL
SELECT *, 'DELETE' AS _change_type, CAST(2 AS INTEGER) AS _change_ordinal, CAST(5 AS BIGINT) AS _commit_snapshot_id FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 4) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5))
