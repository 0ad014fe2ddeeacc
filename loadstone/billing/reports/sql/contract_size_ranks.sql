-- There are few channels, so a window per channel would put most contracts in one task. Ranks come
-- from counts per channel, size and piece (a run of contract ids); only pieces are numbered row by row.
WITH sized AS (
    SELECT co_id, sales_channel, piece, coalesce(n_devices, 0) AS n_devices
    FROM contracts_in_pieces
    LEFT JOIN (SELECT co_id, count(DISTINCT cd_seqno) AS n_devices FROM device_mirror GROUP BY co_id) USING (co_id)
), counts AS (
    SELECT sales_channel, n_devices, piece, count(*) AS n FROM sized GROUP BY ALL
), sizes AS (
    SELECT sales_channel, n_devices,
           sum(n) OVER (PARTITION BY sales_channel) AS n_in_channel,
           sum(n) OVER (PARTITION BY sales_channel ORDER BY n_devices DESC) - n AS n_larger,
           dense_rank() OVER (PARTITION BY sales_channel ORDER BY n_devices DESC) AS dense_size_rank
    FROM (SELECT sales_channel, n_devices, sum(n) AS n FROM counts GROUP BY ALL)
), runs AS (
    SELECT z.*, piece,
           n_larger + sum(n) OVER (PARTITION BY c.sales_channel, c.n_devices ORDER BY piece) - n AS n_before
    FROM counts c
    JOIN sizes z ON z.sales_channel <=> c.sales_channel AND z.n_devices = c.n_devices
), placed AS (
    SELECT s.co_id, s.sales_channel, s.n_devices, n_larger, dense_size_rank, n_in_channel,
           n_before + s.place_in_run - 1 AS n_ahead, n_in_channel DIV 4 AS quarter, n_in_channel % 4 AS n_long_quarters
    FROM (SELECT *, row_number() OVER (PARTITION BY sales_channel, n_devices, piece ORDER BY co_id) AS place_in_run
          FROM sized) s
    JOIN runs r ON r.sales_channel <=> s.sales_channel AND r.n_devices = s.n_devices AND r.piece = s.piece
)
SELECT co_id, sales_channel, n_devices, n_larger + 1 AS size_rank, CAST(dense_size_rank AS BIGINT) AS dense_size_rank,
       n_larger / greatest(n_in_channel - 1, 1) AS rank_share,
       CAST(IF(n_ahead < n_long_quarters * (quarter + 1),
               n_ahead DIV (quarter + 1),
               (n_ahead - n_long_quarters) DIV quarter) + 1 AS INT) AS quartile
FROM placed
