SELECT co_id, cd_seqno, max(upd_timestamp) AS last_change
FROM device_changes
GROUP BY co_id, cd_seqno
