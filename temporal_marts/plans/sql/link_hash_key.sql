-- Distinct (file, login) pairs with hub and length-prefixed link keys.
SELECT log_file_name, user_login,
       unhex(md5(log_file_name)) AS dv_hashkey_hub_account,
       unhex(md5(strlen(log_file_name) || ':' || log_file_name ||
                 CASE WHEN user_login IS NULL THEN '-1:' ELSE strlen(user_login) || ':' || user_login END)) AS dv_hashkey_link
FROM (SELECT DISTINCT log_file_name, user_login FROM game_logs WHERE log_file_name IS NOT NULL)
