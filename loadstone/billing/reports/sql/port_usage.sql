SELECT port_id, count(*) AS n_rows
FROM device_mirror
GROUP BY port_id
