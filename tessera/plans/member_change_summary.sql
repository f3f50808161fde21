-- Per commit of members after the first: rows inserted and deleted, members added, removed
-- and updated (an inserted and a deleted row in the same commit, present before and after).
WITH img AS (
  SELECT version, member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM member_history),
vs AS (SELECT DISTINCT version FROM member_history WHERE version > (SELECT min(version) FROM member_history)),
ins AS (
  SELECT v.version, d.member_id FROM vs v, LATERAL (
    SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM img WHERE img.version = v.version
    EXCEPT ALL
    SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM img WHERE img.version = v.version - 1) d),
del AS (
  SELECT v.version, d.member_id FROM vs v, LATERAL (
    SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM img WHERE img.version = v.version - 1
    EXCEPT ALL
    SELECT member_id, fund_code, status, category, salary, dependants, updated_at, load_no FROM img WHERE img.version = v.version) d),
per AS (
  SELECT version, member_id, sum(i) AS ins, sum(d) AS del FROM (
    SELECT version, member_id, 1 AS i, 0 AS d FROM ins UNION ALL SELECT version, member_id, 0, 1 FROM del)
  GROUP BY version, member_id),
flags AS (
  SELECT p.*, EXISTS (SELECT 1 FROM member_history h WHERE h.version = p.version - 1 AND h.member_id = p.member_id) AS was,
              EXISTS (SELECT 1 FROM member_history h WHERE h.version = p.version AND h.member_id = p.member_id) AS now
  FROM per p)
SELECT version, CAST(sum(ins) AS BIGINT) AS rows_inserted, CAST(sum(del) AS BIGINT) AS rows_deleted,
       count(*) FILTER (WHERE NOT was AND now) AS members_added,
       count(*) FILTER (WHERE was AND NOT now) AS members_removed,
       count(*) FILTER (WHERE was AND now AND ins > 0 AND del > 0) AS members_updated
FROM flags GROUP BY version
