SELECT c.co_id, c.cd_seqno, c.cd_status, c.upd_timestamp, d.last_change
FROM device_changes c
JOIN (SELECT /*+ COALESCE(16777216) */ * FROM last_change_per_device) d ON d.co_id = c.co_id AND d.cd_seqno = c.cd_seqno
