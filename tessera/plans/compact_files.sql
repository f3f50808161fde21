-- Compaction plan of the current members version per partition.
SELECT partition_value, count(*) AS input_files, sum(file_size_bytes)::BIGINT AS input_bytes,
       sum(record_count)::BIGINT AS input_rows,
       greatest(ceil(sum(file_size_bytes) / 268435456.0), 1)::BIGINT AS output_files
FROM (SELECT DISTINCT partition_value, file_path, file_size_bytes, record_count FROM data_files
      WHERE table_name = 'members' AND version = (SELECT version FROM table_commits WHERE table_name = 'members'
         ORDER BY committed_at IS NOT NULL DESC, committed_at DESC, version DESC LIMIT 1))
GROUP BY partition_value
