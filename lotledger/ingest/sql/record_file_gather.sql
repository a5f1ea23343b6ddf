-- For each record file, the one that stands for its name in its year.
WITH named AS (
    SELECT *, split_part(path, '/', -1) AS file_name FROM record_files WHERE lower(path) LIKE '%.dat'
)
SELECT file_id, archive_year, file_name, octet_length(content) AS size_bytes,
       file_id = first_value(file_id) OVER namesakes AS gathered,
       first_value(file_id) OVER namesakes AS gathered_file_id
FROM named
WINDOW namesakes AS (PARTITION BY archive_year, file_name ORDER BY path DESC, file_id DESC)
