"""Expected results of the exact (non-approximate) audits, as DuckDB SQL."""

from loadstone.billing.model import SOURCE_COLUMNS

LATE_CHANGES = """
    WITH seen AS (
        SELECT *, load_date - upd_timestamp::DATE AS age,
               max(upd_timestamp) OVER (
                   PARTITION BY co_id, cd_seqno ORDER BY load_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
               ) AS newest_before
        FROM device_changes
    )
    SELECT load_date, count(*) AS n_rows, count(*) FILTER (upd_timestamp IS NULL) AS n_undated,
           count(*) FILTER (age >= 2) AS n_late, count(*) FILTER (age < 0) AS n_future,
           count(*) FILTER (co_id IS NOT NULL AND cd_seqno IS NOT NULL AND newest_before > upd_timestamp)
               AS n_out_of_order
    FROM seen GROUP BY load_date
"""

RUNS_PER_TABLE = """
    WITH runs AS (
        SELECT 'device_changes' AS table_name, file_id, count(*) AS n_rows FROM device_changes GROUP BY file_id
        UNION ALL SELECT 'device_mirror', file_id, count(*) FROM device_mirror GROUP BY file_id
        UNION ALL SELECT 'account_keys', file_id, count(*) FROM account_keys GROUP BY file_id
    ), parts AS (
        SELECT *, if(regexp_full_match(file_id, '[0-9]{15,17}'), file_id, NULL) AS digits,
               2000 + digits[1:2]::INTEGER AS run_year,
               digits[3:5]::INTEGER AS run_day, digits[6:10]::INTEGER AS run_second,
               run_day BETWEEN 1 AND dayofyear(make_date(run_year, 12, 31)) AND run_second <= 86399 AS is_valid
        FROM runs
    )
    SELECT table_name, file_id, n_rows,
           if(is_valid, make_date(run_year, 1, 1) + to_days(run_day - 1) + to_seconds(run_second), NULL) AS started_at,
           if(is_valid, digits[11:]::BIGINT, NULL) AS process_id
    FROM parts
"""


def _to_string_sql(expr: str, column_name: str) -> str:
    return (
        f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
        if column_name == "upd_timestamp"
        else f"{expr}::VARCHAR"
    )


CHANGE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
           count(DISTINCT {name}) AS n_distinct, {_to_string_sql(f"min({name})", name)} AS min_text,
           {_to_string_sql(f"max({name})", name)} AS max_text
    FROM device_changes
    """ for name in (*SOURCE_COLUMNS, "file_id", "load_date"))

DANGLING_KEYS = """
    SELECT rule_name, missing_value, count(*) AS n_rows FROM (
        SELECT 'change_contract' AS rule_name, co_id::VARCHAR AS missing_value
        FROM device_changes ANTI JOIN service_contracts USING (co_id)
        UNION ALL
        SELECT 'contract_account', customer_id::VARCHAR
        FROM service_contracts ANTI JOIN billing_accounts USING (customer_id)
        UNION ALL
        SELECT 'contract_plan', plan_code FROM service_contracts ANTI JOIN rate_plans USING (plan_code)
        UNION ALL
        SELECT 'account_parent', a.parent_id::VARCHAR
        FROM billing_accounts a ANTI JOIN billing_accounts p ON p.customer_id = a.parent_id
    ) WHERE missing_value IS NOT NULL GROUP BY ALL
"""
