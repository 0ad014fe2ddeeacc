"""DuckDB SQL for the expected results of the Python rule jobs."""

SERIAL_VALIDATION_RESULTS = """
    SELECT co_id, cd_seqno, cd_sm_num, sim_digits,
           CASE WHEN sim_digits IS NULL THEN 'missing'
                WHEN length(sim_digits) <> 19 THEN 'bad_length'
                WHEN list_sum([
                    if(i % 2 = 1, sim_digits[i]::INTEGER, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][sim_digits[i]::INTEGER + 1])
                    FOR i IN range(1, 20)
                ]) % 10 <> 0 THEN 'bad_check'
                ELSE 'valid' END AS verdict
    FROM (SELECT *, regexp_replace(cd_sm_num, '[^0-9]', '', 'g') AS sim_digits FROM device_changes)
"""

_PERIODS = """
    SELECT DISTINCT row_num, co_id, cd_activ_date AS start_day, least(cd_deactiv_date, DATE '2022-03-04') AS end_day
    FROM device_mirror WHERE start_day < end_day
"""

SERVICE_SPELLS = f"""
    WITH edges AS (
        SELECT co_id, unnest([start_day, end_day]) AS edge_day, unnest([1, -1]) AS step FROM ({_PERIODS})
    ), levels AS (
        SELECT co_id, edge_day, sum(step) AS change,
               sum(sum(step)) OVER (PARTITION BY co_id ORDER BY edge_day) AS in_service
        FROM edges GROUP BY co_id, edge_day
    ), spells AS (
        SELECT co_id, lead(edge_day) OVER (PARTITION BY co_id ORDER BY edge_day) - edge_day AS n_days
        FROM levels WHERE in_service IN (0, change) QUALIFY in_service > 0
    )
    SELECT co_id, coalesce(sum(n_days), 0)::BIGINT AS covered_days, count(n_days) AS n_spells,
           coalesce(max(n_days), 0) AS longest_spell
    FROM (SELECT DISTINCT co_id FROM device_mirror) LEFT JOIN spells USING (co_id) GROUP BY co_id
"""

SERVICE_YEARS = f"""
    SELECT row_num, y::INTEGER AS service_year, greatest(start_day, make_date(y, 1, 1)) AS first_day,
           least(end_day - 1, make_date(y, 12, 31)) AS last_day, (last_day - first_day + 1)::INTEGER AS service_days
    FROM (SELECT *, unnest(generate_series(year(start_day), year(end_day - 1))) AS y FROM ({_PERIODS}))
"""
