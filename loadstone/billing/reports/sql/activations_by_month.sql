-- Rolling up per contract first leaves one distinct count in each aggregate, which needs no second expansion.
WITH activations AS (
    SELECT co_id, cd_seqno, cd_deactiv_date, year(cd_activ_date) AS activ_year, month(cd_activ_date) AS activ_month
    FROM device_mirror
    WHERE cd_activ_date IS NOT NULL
), per_contract AS (
    SELECT activ_year, activ_month, count(*) AS n_rows, count(DISTINCT cd_seqno) AS n_devices,
           count_if(cd_deactiv_date <= :AS_OF) AS n_ended
    FROM activations
    GROUP BY co_id, ROLLUP (activ_year, activ_month)
)
SELECT CASE WHEN activ_year IS NULL THEN 'all' WHEN activ_month IS NULL THEN 'year' ELSE 'month' END AS total_level,
       activ_year, activ_month, sum(n_rows) AS n_rows, sum(n_devices) AS n_devices, count(*) AS n_contracts,
       sum(n_ended) AS n_ended
FROM per_contract
GROUP BY activ_year, activ_month
