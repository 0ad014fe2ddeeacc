SELECT co_id, cd_seqno,
       coalesce(upd_timestamp, CAST(cd_activ_date AS TIMESTAMP_NTZ), CAST(:UNKNOWN_TIME AS TIMESTAMP_NTZ))
           AS effective_at,
       coalesce(cd_seqno, 0) + 1 AS next_seqno
FROM device_changes
