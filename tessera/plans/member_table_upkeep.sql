-- Daily upkeep of members: files of pruned versions and old orphan files.
WITH kept AS (
  SELECT version FROM (SELECT version, row_number() OVER (
           ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC) AS rn
         FROM table_commits WHERE table_name = 'members') WHERE rn <= 2
  UNION SELECT version FROM read_tags WHERE table_name = 'members')
SELECT file_path AS path, 'expire' AS action FROM data_files WHERE table_name = 'members'
GROUP BY file_path HAVING NOT bool_or(version IN (SELECT version FROM kept))
UNION ALL
SELECT object_path, 'orphan' FROM ({{tessera.plans:orphan_files}})
