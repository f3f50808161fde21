-- Member ids in image 2 and not in image 5.
SELECT DISTINCT member_id FROM member_history WHERE version = 2
EXCEPT
SELECT member_id FROM member_history WHERE version = 5
