SELECT co_id, cd_seqno, cd_status, upd_timestamp, cd_userlastmod,
       CASE WHEN cd_deactiv_date IS NULL THEN 'open'
            WHEN cd_activ_date IS NULL THEN 'unknown'
            WHEN cd_deactiv_date < cd_activ_date THEN 'inverted'
            ELSE 'dated'
       END AS end_kind
FROM device_changes
WHERE trim(cd_status) IN ('S', 's', 'D', 'd')
  AND (cd_userlastmod IS NULL OR cd_userlastmod LIKE 'op%')
  -- Bounds on the bare column reach the scan, which a test on its date would not.
  AND upd_timestamp >= CAST(:FIRST_DAY AS TIMESTAMP_NTZ)
  AND upd_timestamp < CAST(date_add(:LAST_DAY, 1) AS TIMESTAMP_NTZ)
