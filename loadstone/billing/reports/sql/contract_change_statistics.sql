-- Changes are first counted per age in days. The exact median then needs a running total over those
-- counts, whose number the calendar bounds however many changes a contract has.
WITH ages AS (
    SELECT co_id, datediff(load_date, cd_activ_date) AS age, count(*) AS n_changes, count(cd_activ_date) AS n,
           min(upd_timestamp) AS first_change, max(upd_timestamp) AS last_change
    FROM device_changes
    GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY co_id ORDER BY age) AS n_up_to, sum(n) OVER (PARTITION BY co_id) AS n_all
    FROM ages
), totals AS (
    SELECT co_id, sum(n_changes) AS n_changes, min(first_change) AS first_change, max(last_change) AS last_change,
           min(age) FILTER (WHERE 2 * n_up_to >= n_all) AS lower_middle,
           min(age) FILTER (WHERE 2 * n_up_to > n_all) AS upper_middle,
           sum(n) AS n_ages,
           sum(CAST(n AS DECIMAL(18, 0)) * age) AS age_sum,
           sum(CAST(n AS DECIMAL(18, 0)) * age * age) AS square_sum
    FROM ranked
    GROUP BY co_id
), variety AS (
    SELECT co_id, count(DISTINCT cd_seqno) AS n_devices, count(DISTINCT cd_userlastmod) AS n_users
    FROM device_changes
    GROUP BY co_id
)
SELECT t.co_id, n_changes, n_devices, n_users, first_change, last_change,
       CAST(age_sum AS DOUBLE) / nullif(n_ages, 0) AS mean_age,
       (lower_middle + upper_middle) / 2 AS median_age,
       CASE WHEN n_ages > 1
            THEN sqrt(CAST(n_ages * square_sum - age_sum * age_sum AS DOUBLE) / n_ages / (n_ages - 1))
       END AS stddev_age
FROM totals t
JOIN variety v ON v.co_id <=> t.co_id
