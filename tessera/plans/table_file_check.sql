-- Files that table versions need but storage lacks or holds with another size.
SELECT file_path, version, table_name, 'missing' AS problem, record_count FROM data_files
WHERE file_path NOT IN (SELECT object_path FROM storage_objects)
UNION ALL
SELECT d.file_path, d.version, d.table_name, 'size', d.record_count
FROM data_files d JOIN storage_objects s ON s.object_path = d.file_path WHERE s.size_bytes <> d.file_size_bytes
