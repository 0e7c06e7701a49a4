-- Every pointer with the rows of both numbered satellites that carry its key and number.
SELECT s.snapshotdate, s.dv_hashkey_hub_account, s.log_file_name, s.sequence_number,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM numbered_snapshots s
JOIN numbered_lines a ON a.dv_hashkey_hub_account = s.dv_hashkey_hub_account AND a.sequence_number = s.sequence_number
JOIN numbered_events b ON b.dv_hashkey_hub_account = s.dv_hashkey_hub_account AND b.sequence_number = s.sequence_number
