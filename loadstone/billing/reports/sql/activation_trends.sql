-- The windows see one row per contract and day, so the calendar bounds even a fleet's partition.
WITH days AS (
    SELECT co_id, cd_activ_date, count(DISTINCT cd_seqno) AS n_activated
    FROM device_mirror
    WHERE cd_activ_date IS NOT NULL
    GROUP BY co_id, cd_activ_date
)
SELECT co_id, cd_activ_date, n_activated,
       sum(n_activated) OVER (PARTITION BY co_id ORDER BY cd_activ_date ROWS UNBOUNDED PRECEDING) AS running_total,
       sum(n_activated) OVER (PARTITION BY co_id ORDER BY cd_activ_date RANGE 29 PRECEDING) AS last_30_days,
       lead(cd_activ_date) OVER (PARTITION BY co_id ORDER BY cd_activ_date) AS next_date
FROM days
