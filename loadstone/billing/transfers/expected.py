"""DuckDB SQL for the expected results of the transfer jobs."""

from loadstone.billing.model import FIRST_RUN, SECOND_RUN

COPY_METRICS = """
    SELECT 'billing_accounts' AS table_name, count(*) AS n_rows, 8 AS n_columns, count(DISTINCT customer_id) AS n_ids,
           0::BIGINT AS n_stamped
    FROM billing_accounts
    UNION ALL SELECT 'service_contracts', count(*), 11, count(DISTINCT co_id), count(*) FROM service_contracts
    UNION ALL SELECT 'device_changes', count(*), 11, count(DISTINCT co_id), count(*) FROM device_changes
"""

DELETE_NOTICES = "SELECT co_id, cd_seqno, deleted_at, load_date FROM device_deletes"

FEBRUARY_CHANGES = (
    "SELECT * FROM device_changes WHERE strftime(load_date, '%Y%m') = '202202'"
)

ACCOUNTS_WITH_DECLARED_SCHEMA = """
    SELECT customer_id, account_name, credit_limit, opened_date, address.city AS city, address.postcode AS postcode,
           NULL::VARCHAR AS tax_code
    FROM billing_accounts
"""

CHANGES_PER_SOURCE = """
    SELECT 'by_query' AS source_name, co_id, count(*) AS n_rows, max(upd_timestamp) AS last_change
    FROM device_changes WHERE cd_deactiv_date IS NOT NULL GROUP BY co_id
    UNION ALL
    SELECT 'by_table', co_id, count(*), max(upd_timestamp) FROM device_changes GROUP BY co_id
"""

EXPORTED_ACCOUNTS = f"""
    SELECT customer_id, parent_id, nullif(account_name, '') AS account_name, nullif(segment_name, '') AS segment_name,
           credit_limit, opened_date, nullif(notes, '') AS notes, '{FIRST_RUN}' AS file_id
    FROM billing_accounts
"""

CONTRACTS_PER_FORMAT = (
    "SELECT unnest(['parquet', 'orc', 'json']) AS file_format, * FROM service_contracts"
)

STAMPED_NOTICES = f"""
    SELECT co_id, cd_seqno, deleted_at, del_reason,
           if(load_date = max(load_date) OVER (), '{SECOND_RUN}', '{FIRST_RUN}') AS file_id, load_date
    FROM device_deletes
"""

STATUS_COUNTS_BEFORE_AND_AFTER_DELETE = """
    SELECT 'before' AS read_at, cd_status, count(*) AS n_rows FROM device_mirror GROUP BY cd_status
    UNION ALL
    SELECT 'after', cd_status, count(*)
    FROM device_mirror ANTI JOIN device_deletes USING (co_id, cd_seqno) GROUP BY cd_status
"""

SAVE_MODE_OUTCOMES = """
    WITH changes AS (SELECT load_date, load_date = min(load_date) OVER () AS is_old FROM device_changes),
         modes AS (SELECT unnest(['append', 'overwrite', 'ignore', 'error', 'unset']) AS save_mode),
         outcomes AS (
             SELECT save_mode, save_mode IN ('error', 'unset') AS failed, count(load_date) AS n_rows,
                    count(DISTINCT load_date) AS n_loads
             FROM modes LEFT JOIN changes ON save_mode = 'append' OR is_old = (save_mode <> 'overwrite')
             GROUP BY save_mode
         )
    SELECT unnest(['folder', 'catalog']) AS target_kind, * FROM outcomes
"""
