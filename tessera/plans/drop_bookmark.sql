-- Bookmarks without (members, kv_sync).
SELECT * FROM read_tags WHERE NOT (table_name = 'members' AND consumer = 'kv_sync')
