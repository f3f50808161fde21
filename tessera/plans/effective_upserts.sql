-- Inserts from 2 to 5 not cancelled by a delete equal except in load_no.
SELECT i.* FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2)) i
WHERE NOT EXISTS (
  SELECT 1 FROM ((SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 2) EXCEPT ALL (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history WHERE version = 5)) d
  WHERE i.member_id IS NOT DISTINCT FROM d.member_id AND i.fund_code IS NOT DISTINCT FROM d.fund_code AND i.status IS NOT DISTINCT FROM d.status AND i.category IS NOT DISTINCT FROM d.category AND i.salary IS NOT DISTINCT FROM d.salary AND i.dependants IS NOT DISTINCT FROM d.dependants AND i.updated_at IS NOT DISTINCT FROM d.updated_at)
