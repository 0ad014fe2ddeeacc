-- One aggregate reduces both feeds to the devices that changed and have no notice, so that no hot key
-- reaches the right side of the join. The hint lets Spark split the left side.
WITH wanted AS (
    SELECT /*+ COALESCE(16777216) */ co_id, cd_seqno
    FROM (
        SELECT co_id, cd_seqno, false AS is_notice FROM device_changes
        UNION ALL
        SELECT co_id, cd_seqno, true FROM device_deletes
    )
    GROUP BY co_id, cd_seqno
    HAVING NOT bool_or(is_notice)
)
SELECT row_num, co_id, cd_seqno, cd_status
FROM device_mirror
LEFT SEMI JOIN wanted USING (co_id, cd_seqno)
