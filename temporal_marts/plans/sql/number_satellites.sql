-- Distinct lines of both satellites numbered per file, joined to the distinct pointers of every snapshot date.
WITH lines AS (
  SELECT log_file_name, log_file_row_id, min(date_trunc('second', load_ltz)) AS first_load
  FROM (SELECT log_file_name, log_file_row_id, load_ltz FROM game_logs
        UNION ALL SELECT log_file_name, log_file_row_id, load_ltz FROM game_logs_copy)
  WHERE log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL GROUP BY 1, 2),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY log_file_name ORDER BY first_load NULLS LAST, log_file_row_id) AS sequence_number FROM lines)
SELECT DISTINCT snapshotdate, unhex(md5(log_file_name)) AS dv_hashkey_hub_account, sequence_number, log_file_name, log_file_row_id
FROM pit_snapshots JOIN numbered USING (log_file_name, log_file_row_id) WHERE snapshotdate IS NOT NULL
