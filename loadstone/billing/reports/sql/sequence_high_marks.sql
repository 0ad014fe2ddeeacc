SELECT 'device_mirror' AS table_name, coalesce(max(row_num), 0) AS high_mark FROM device_mirror
UNION ALL
SELECT 'account_keys', coalesce(max(account_key), 0) FROM account_keys
