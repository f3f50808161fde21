-- Every member_history row as stored.
SELECT * FROM member_history
