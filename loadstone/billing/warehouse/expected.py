"""DuckDB SQL for the expected contents of the warehouse tables."""

from loadstone.billing.extracts.expected import file_records_sql
from loadstone.billing.model import FIRST_RUN, SECOND_RUN

ACCOUNT_KEYS = f"""
    SELECT * FROM account_keys
    UNION ALL
    SELECT (SELECT coalesce(max(account_key), 0) FROM account_keys) + row_number() OVER (ORDER BY customer_id),
           'BILLING', customer_id, '{SECOND_RUN}'
    FROM billing_accounts
    WHERE customer_id NOT IN (SELECT customer_id FROM account_keys WHERE source_system = 'BILLING')
"""

ACCOUNT_SUMMARY = f"""
    SELECT a.customer_id, a.segment_name, count(DISTINCT c.co_id) AS n_contracts,
           count(DISTINCT m.co_id || '/' || m.cd_seqno) AS n_active_devices,
           max(m.cd_activ_date) AS last_activation, '{FIRST_RUN}' AS file_id
    FROM billing_accounts a
    LEFT JOIN service_contracts c ON c.customer_id = a.customer_id
    LEFT JOIN (SELECT * FROM device_mirror WHERE trim(cd_status, ' ') IN ('A', 'a')) m ON m.co_id = c.co_id
    GROUP BY a.customer_id, a.segment_name
"""

STATUS_ACTIVITY = """
    SELECT run_label, co_id, count(*) AS n_changes, max(upd_timestamp) AS last_change
    FROM (VALUES ('S', TIMESTAMP '2022-02-25', 'it''s a=b'), ('A', TIMESTAMP '2020-01-01', '$.path #x#'))
         AS runs(status, since, run_label)
    JOIN device_changes ON cd_status = status AND upd_timestamp >= since
    GROUP BY ALL
"""

REVENUE_MART = f"""
    SELECT n_name, date_trunc('month', o_orderdate)::DATE AS order_month, count(DISTINCT o_orderkey) AS n_orders,
           count(*) AS n_lines, sum(coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0))) AS revenue,
           '{FIRST_RUN}' AS file_id
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    WHERE l_returnflag IS DISTINCT FROM 'R' AND o_orderdate IS NOT NULL
    GROUP BY n_name, order_month
"""

DEVICE_FACTS = f"""
    SELECT DISTINCT m.row_num, m.co_id, m.cd_seqno, coalesce(k.account_key, -1) AS account_key, c.plan_code,
           coalesce(strftime(m.cd_activ_date, '%Y%m%d')::INTEGER, -1) AS activ_date_key, '{SECOND_RUN}' AS file_id
    FROM device_mirror m
    LEFT JOIN service_contracts c ON c.co_id = m.co_id
    LEFT JOIN account_keys k ON k.customer_id = c.customer_id AND k.source_system = 'BILLING'
"""

CHANNEL_ACTIVITY = f"""
    WITH counted AS (
        SELECT sales_channel,
               (SELECT count(*) FROM device_changes x WHERE x.co_id = c.co_id) AS changed,
               (SELECT count(*) FROM device_deletes x WHERE x.co_id = c.co_id) AS deleted
        FROM service_contracts c
    )
    SELECT sales_channel, count(*) AS n_contracts, count(*) FILTER (changed > 0) AS n_changed_contracts,
           sum(changed)::BIGINT AS n_changes, sum(deleted)::BIGINT AS n_deletes, '{FIRST_RUN}' AS file_id
    FROM counted GROUP BY sales_channel
"""

CLEANSED_CHANGES = """
    SELECT DISTINCT co_id, cd_seqno, cd_activ_date, cd_deactiv_date, port_id,
           nullif(trim(cd_sm_num, ' '), '') AS cd_sm_num, upper(nullif(trim(cd_status, ' '), '')) AS cd_status,
           upd_timestamp, upper(nullif(trim(cd_userlastmod, ' '), '')) AS cd_userlastmod
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
"""

DEVICE_OBSERVATIONS = """
    SELECT DISTINCT 'device_changes' AS table_name, co_id, cd_seqno, upd_timestamp AS seen_at
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL
    UNION ALL
    SELECT 'device_mirror', co_id, cd_seqno, coalesce(upd_timestamp, cd_activ_date::TIMESTAMP) FROM device_mirror
    UNION ALL
    SELECT 'device_deletes', co_id, cd_seqno, coalesce(deleted_at, load_date::TIMESTAMP) FROM device_deletes
"""

CHANGE_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS summary_name, {name} AS group_value, count(*) AS n_changes, count(DISTINCT co_id) AS n_contracts
    FROM device_changes LEFT JOIN service_contracts USING (co_id) GROUP BY {name}
    """ for name in ("plan_code", "sales_channel", "cd_status"))

INCREMENTALLY_LOADED_CHANGES = f"""
    SELECT stored_in, c.* REPLACE (if(load_date = max(load_date) OVER (), '{SECOND_RUN}', '{FIRST_RUN}') AS file_id)
    FROM device_changes c, (VALUES ('history'), ('folder')) targets (stored_in)
"""

CONTRACT_VERSIONS = f"""
    WITH sightings AS (
        SELECT co_id, customer_id, plan_code, DATE '2022-03-01' AS valid_from FROM service_contracts
        UNION ALL
        SELECT v[1]::BIGINT AS co_id, v[2]::BIGINT, v[3], load_date
        FROM ({file_records_sql("CONTRACTS_*.csv", "contracts.json")}) WHERE co_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY load_date, co_id ORDER BY file_name DESC, line_no DESC) = 1
    ), versions AS (
        SELECT * FROM sightings
        WINDOW earlier AS (PARTITION BY co_id ORDER BY valid_from)
        QUALIFY row_number() OVER earlier = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER earlier
             OR plan_code IS DISTINCT FROM lag(plan_code) OVER earlier
    )
    SELECT row_number() OVER (ORDER BY valid_from, co_id) AS contract_key, *,
           lead(valid_from) OVER (PARTITION BY co_id ORDER BY valid_from) AS valid_to
    FROM versions
"""
