"""Expected account hierarchy and SIM groups, as recursive CTEs in DuckDB SQL."""

TOP_ACCOUNTS = """
    WITH RECURSIVE below AS (
        SELECT a.customer_id, a.customer_id AS root_id, 0 AS n_links
        FROM billing_accounts a ANTI JOIN billing_accounts p ON p.customer_id = a.parent_id
        UNION ALL
        SELECT a.customer_id, b.root_id, b.n_links + 1
        FROM billing_accounts a JOIN below b ON a.parent_id = b.customer_id
    )
    SELECT customer_id, root_id, n_links FROM billing_accounts LEFT JOIN below USING (customer_id)
"""

SUBTREE_TOTALS = """
    WITH RECURSIVE subtree AS (
        SELECT customer_id AS top_id, customer_id AS member_id FROM billing_accounts
        UNION
        SELECT s.top_id, a.customer_id FROM subtree s JOIN billing_accounts a ON a.parent_id = s.member_id
    )
    SELECT s.top_id AS customer_id, count(*) AS n_accounts, coalesce(sum(c.n), 0)::BIGINT AS n_contracts,
           coalesce(sum(a.credit_limit), 0)::DECIMAL(22, 2) AS total_credit
    FROM subtree s
    JOIN billing_accounts a ON a.customer_id = s.member_id
    LEFT JOIN (SELECT customer_id, count(*) AS n FROM service_contracts GROUP BY ALL) c ON c.customer_id = s.member_id
    GROUP BY s.top_id
"""

SIM_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT co_id, regexp_replace(cd_sm_num, '[^0-9]', '', 'g') AS serial
        FROM (SELECT co_id, cd_sm_num FROM device_mirror UNION ALL SELECT co_id, cd_sm_num FROM device_changes)
        WHERE co_id IS NOT NULL
    ), links AS (
        SELECT DISTINCT a.co_id, b.co_id AS other_id FROM uses a JOIN uses b USING (serial) WHERE length(serial) = 19
    ), connected AS (
        SELECT DISTINCT co_id, co_id AS other_id FROM uses
        UNION
        SELECT c.co_id, l.other_id FROM connected c JOIN links l ON l.co_id = c.other_id
    )
    SELECT co_id, min(other_id) AS group_id, count(*) AS group_size FROM connected GROUP BY co_id
"""
