-- History rows of the kept versions: the two newest plus every members bookmark.
SELECT * FROM member_history
WHERE version IN (
  SELECT version FROM (SELECT version, row_number() OVER (
           ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC) AS rn
         FROM table_commits WHERE table_name = 'members') WHERE rn <= 2
  UNION SELECT version FROM read_tags WHERE table_name = 'members')
