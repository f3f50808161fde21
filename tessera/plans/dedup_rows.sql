-- Distinct member_history rows over all nine columns.
SELECT DISTINCT * FROM member_history
