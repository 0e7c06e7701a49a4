-- Distinct log file names with their binary and hex MD5 keys.
SELECT log_file_name, unhex(md5(log_file_name)) AS dv_hashkey_hub_account, md5(log_file_name) AS hash_hex
FROM (SELECT DISTINCT log_file_name FROM game_logs WHERE log_file_name IS NOT NULL)
