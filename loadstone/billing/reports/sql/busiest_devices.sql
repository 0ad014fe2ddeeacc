-- The limit comes first, so the window only ever numbers the rows of the report.
WITH busiest AS (
    SELECT co_id, cd_seqno, count(*) AS n_changes, max(upd_timestamp) AS last_change
    FROM device_changes
    WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
    GROUP BY co_id, cd_seqno
    ORDER BY n_changes DESC, co_id, cd_seqno
    LIMIT :PLACES
)
SELECT row_number() OVER (ORDER BY n_changes DESC, co_id, cd_seqno) AS place, *
FROM busiest
