SELECT keyed.*, 'I' AS upd_cd_status, 'I' AS upd_cd_deactiv_date, 'I' AS action_flg
FROM (SELECT * EXCEPT (file_id, load_date) FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL) keyed
