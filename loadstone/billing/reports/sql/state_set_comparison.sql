-- All five set operations follow from the two counts of a state, so one aggregate serves them all.
WITH states AS (
    SELECT co_id, cd_seqno, cd_status, count_if(is_staged) AS staged, count_if(NOT is_staged) AS mirrored
    FROM (
        SELECT co_id, cd_seqno, cd_status, true AS is_staged FROM device_changes
        UNION ALL
        SELECT co_id, cd_seqno, cd_status, false FROM device_mirror
    )
    GROUP BY co_id, cd_seqno, cd_status
)
SELECT set_op, co_id, cd_seqno, cd_status, n_copies
FROM states
LATERAL VIEW stack(
    5,
    'union', 1L,
    'intersect', least(staged, mirrored, 1),
    'except', IF(mirrored = 0, 1L, 0L),
    'intersect_all', least(staged, mirrored),
    'except_all', staged - mirrored
) results AS set_op, n_copies
WHERE n_copies > 0
