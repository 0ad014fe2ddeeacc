-- The one-row aggregate is a scalar subquery, which Spark computes once and needs no join for.
SELECT row_num, co_id, cd_seqno, (SELECT max(row_num) FROM device_mirror) - row_num AS numbers_since
FROM device_mirror
