-- Spark applies the limit on the place before the shuffle too, so a fleet sends few rows per partition.
WITH devices AS (
    SELECT co_id, cd_seqno, max(cd_activ_date) AS cd_activ_date
    FROM device_mirror
    WHERE cd_activ_date IS NOT NULL
    GROUP BY co_id, cd_seqno
), placed AS (
    SELECT co_id, row_number() OVER (PARTITION BY co_id ORDER BY cd_activ_date DESC, cd_seqno DESC) AS place,
           cd_seqno, cd_activ_date
    FROM devices
)
SELECT * FROM placed WHERE place <= :PLACES
