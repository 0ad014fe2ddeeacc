-- The service periods on ports that have more than one, each with whether its port is crowded.
WITH periods AS (
    SELECT DISTINCT row_num, co_id, cd_seqno, port_id, cd_activ_date AS first_day, cd_deactiv_date AS end_day
    FROM device_mirror
    WHERE port_id IS NOT NULL AND cd_activ_date IS NOT NULL AND coalesce(cd_deactiv_date > cd_activ_date, true)
), ports AS (
    SELECT /*+ COALESCE(16777216) */ port_id, count(*) > :CROWDED_ABOVE AS is_crowded, max(first_day) AS last_start
    FROM periods
    GROUP BY port_id
    HAVING count(*) > 1
)
-- Days after the port's last start cannot begin an overlap, so open periods can end there.
SELECT periods.*, least(date_sub(end_day, 1), last_start) AS last_day, is_crowded
FROM periods
JOIN ports USING (port_id)
