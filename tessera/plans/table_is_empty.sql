-- Existing, non-empty tables are not empty; a missing table is.
SELECT 'member_history' AS table_name, (SELECT count(*) = 0 FROM member_history) AS is_empty
UNION ALL SELECT 'fund_ref', (SELECT count(*) = 0 FROM fund_ref)
UNION ALL SELECT 'no_such_table', TRUE
