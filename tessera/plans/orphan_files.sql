-- Unreferenced members data files older than one day at 2026-01-01.
SELECT object_path, size_bytes, modified_at FROM storage_objects
WHERE starts_with(object_path, 'lake/warehouse/members/data/')
  AND modified_at < TIMESTAMP '2025-12-31 00:00:00'
  AND object_path NOT IN (SELECT file_path FROM data_files WHERE table_name = 'members')
