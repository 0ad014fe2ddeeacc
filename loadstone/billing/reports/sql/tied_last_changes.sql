-- The keys must be equal, but a null time matches the null last change of a device without any times.
SELECT c.co_id, c.cd_seqno, d.last_change, count(*) AS n_rows
FROM device_changes c
JOIN last_change_per_device d ON d.co_id = c.co_id AND d.cd_seqno = c.cd_seqno AND d.last_change <=> c.upd_timestamp
GROUP BY c.co_id, c.cd_seqno, d.last_change
