-- Current version per table: latest commit time, NULL oldest, ties to the higher version.
SELECT table_name, version, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name
         ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC) AS rn
  FROM table_commits)
WHERE rn = 1
