-- Bookmark status against each table's current version.
WITH cur AS (
  SELECT table_name, version FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name
           ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC) AS rn
    FROM table_commits) WHERE rn = 1)
SELECT t.table_name, t.consumer, t.version AS bookmarked, c.version AS current,
       coalesce(t.version <> c.version, FALSE) AS changed
FROM read_tags t LEFT JOIN cur c ON t.table_name = c.table_name
