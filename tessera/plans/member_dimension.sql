-- One row per member state and unbroken run of versions that hold it.
WITH v AS (SELECT version, row_number() OVER (ORDER BY version) AS n,
                  (SELECT max(committed_at) FROM table_commits c WHERE c.table_name = 'members' AND c.version = h.version) AS at
           FROM (SELECT DISTINCT version FROM member_history) h),
s AS (SELECT DISTINCT member_id, fund_code, status, category, salary, dependants, updated_at, v.n
      FROM member_history JOIN v USING (version)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY member_id, fund_code, status, category, salary, dependants, updated_at ORDER BY n) AS run FROM s),
runs AS (SELECT member_id, fund_code, status, category, salary, dependants, updated_at, min(n) AS a, max(n) + 1 AS b
         FROM g GROUP BY member_id, fund_code, status, category, salary, dependants, updated_at, run)
SELECT member_id, fund_code, status, category, salary, dependants, updated_at, f.version AS from_version, t.version AS to_version,
       f.at AS valid_from, t.at AS valid_to, t.version IS NULL AS is_current
FROM runs JOIN v f ON f.n = runs.a LEFT JOIN v t ON t.n = runs.b
