-- Bookmarks with (members, silver_merge) moved to the current members version.
SELECT table_name, consumer, version, tagged_at FROM read_tags
WHERE NOT (table_name = 'members' AND consumer = 'silver_merge')
UNION ALL
SELECT 'members', 'silver_merge',
       (SELECT version FROM table_commits WHERE table_name = 'members'
        ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC LIMIT 1),
       TIMESTAMP '2026-01-02 11:00:00'
