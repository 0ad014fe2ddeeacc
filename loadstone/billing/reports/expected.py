"""Reference implementations of the reports, as DuckDB SQL."""

from loadstone.billing.expected import LATEST_CHANGES, SOURCE_LIST
from loadstone.billing.extracts.expected import ORDER_OBJECTS

OPERATOR_DEACTIVATIONS = """
    SELECT co_id, cd_seqno, cd_status, upd_timestamp, cd_userlastmod,
           CASE WHEN cd_deactiv_date IS NULL THEN 'open' WHEN cd_activ_date IS NULL THEN 'unknown'
                WHEN cd_deactiv_date < cd_activ_date THEN 'inverted' ELSE 'dated' END AS end_kind
    FROM device_changes
    WHERE regexp_full_match(cd_status, ' *[SsDd] *') AND coalesce(starts_with(cd_userlastmod, 'op'), true)
      AND upd_timestamp::DATE BETWEEN DATE '2022-02-22' AND DATE '2022-02-28'
"""

VALUABLE_ACCOUNTS_WITH_CHURN = """
    SELECT customer_id, segment_name, credit_limit,
           (SELECT count(*) FROM service_contracts c WHERE c.customer_id = a.customer_id) AS n_contracts
    FROM billing_accounts a
    WHERE credit_limit * (SELECT count(credit_limit) FROM billing_accounts s WHERE s.segment_name = a.segment_name)
          > (SELECT sum(credit_limit) FROM billing_accounts s WHERE s.segment_name = a.segment_name)
      AND EXISTS (SELECT 1 FROM service_contracts c WHERE c.customer_id = a.customer_id AND churned = 1)
"""

ENRICHED_CHANGES = """
    SELECT d.co_id, d.cd_seqno, d.upd_timestamp, c.customer_id, c.plan_code, a.account_name, a.address.city AS city
    FROM device_changes d
    LEFT JOIN service_contracts c ON c.co_id = d.co_id
    LEFT JOIN billing_accounts a ON a.customer_id = c.customer_id
"""

ACCOUNTS_AND_CONTRACTS = """
    SELECT coalesce(a.customer_id, c.customer_id) AS customer_id, c.co_id,
           CASE WHEN c.co_id IS NULL THEN 'account_only' WHEN a.customer_id IS NULL THEN 'contract_only' ELSE 'both' END
           AS match_kind, c.plan_code, a.segment_name
    FROM billing_accounts a FULL JOIN service_contracts c ON c.customer_id = a.customer_id
"""

CHANGED_UNDELETED_DEVICES = """
    SELECT row_num, co_id, cd_seqno, cd_status FROM device_mirror m
    WHERE EXISTS (SELECT 1 FROM device_changes x WHERE x.co_id = m.co_id AND x.cd_seqno = m.cd_seqno)
      AND NOT EXISTS (SELECT 1 FROM device_deletes x WHERE x.co_id = m.co_id AND x.cd_seqno = m.cd_seqno)
"""

PORT_RANGE_USAGE = """
    SELECT range_id, switch_code, greatest(last_port - first_port + 1, 0) AS n_ports, count(port_id) AS n_rows,
           count(DISTINCT port_id) AS n_used_ports
    FROM port_ranges LEFT JOIN device_mirror ON port_id BETWEEN first_port AND last_port
    GROUP BY ALL
"""

PRICES_AT_SIGNING = """
    SELECT c.co_id, c.plan_code, c.co_signed_date, count(p.valid_from) OVER (PARTITION BY c.co_id) AS n_matches,
           p.valid_from, p.plan_family, p.monthly_fee
    FROM service_contracts c
    LEFT JOIN rate_plans p ON p.plan_code = c.plan_code AND p.valid_from <= c.co_signed_date
                          AND c.co_signed_date < coalesce(p.valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY c.co_id ORDER BY p.valid_from DESC) = 1
"""

PORT_CONFLICTS = """
    WITH periods AS (
        SELECT DISTINCT *, coalesce(cd_deactiv_date, DATE 'infinity') AS end_day
        FROM device_mirror WHERE cd_activ_date IS NOT NULL
    )
    SELECT a.row_num AS row_num_a, b.row_num AS row_num_b, a.port_id,
           greatest(a.cd_activ_date, b.cd_activ_date) AS overlap_from,
           least(a.cd_deactiv_date, b.cd_deactiv_date) AS overlap_to
    FROM periods a JOIN periods b ON a.port_id = b.port_id AND a.row_num < b.row_num
    WHERE (a.co_id <> b.co_id OR a.cd_seqno <> b.cd_seqno) AND overlap_from < least(a.end_day, b.end_day)
"""

STATE_SET_COMPARISON = " UNION ALL ".join(f"""
    SELECT '{name}' AS set_op, co_id, cd_seqno, cd_status, count(*) AS n_copies
    FROM (SELECT co_id, cd_seqno, cd_status FROM device_changes
          {name.replace("_", " ")} SELECT co_id, cd_seqno, cd_status FROM device_mirror)
    GROUP BY co_id, cd_seqno, cd_status
    """ for name in ("union", "intersect", "except", "intersect_all", "except_all"))

MOST_CHANGED_DEVICES = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, co_id, cd_seqno))::INTEGER AS place, co_id, cd_seqno,
           count(*) AS n_changes, max(upd_timestamp) AS last_change
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
    GROUP BY co_id, cd_seqno QUALIFY place <= 100
"""

NEWEST_DEVICES_PER_CONTRACT = """
    SELECT co_id, (row_number() OVER (PARTITION BY co_id ORDER BY activated DESC, cd_seqno DESC))::INTEGER AS place,
           cd_seqno, activated AS cd_activ_date
    FROM (SELECT co_id, cd_seqno, max(cd_activ_date) AS activated FROM device_mirror GROUP BY ALL)
    WHERE activated IS NOT NULL QUALIFY place <= 3
"""

CONTRACT_CHANGE_STATISTICS = """
    SELECT co_id, count(*) AS n_changes, count(DISTINCT cd_seqno) AS n_devices,
           count(DISTINCT cd_userlastmod) AS n_users,
           min(upd_timestamp) AS first_change, max(upd_timestamp) AS last_change, avg(age) AS mean_age,
           median(age)::DOUBLE AS median_age, stddev_samp(age) AS stddev_age
    FROM (SELECT *, load_date - cd_activ_date AS age FROM device_changes) GROUP BY co_id
"""

CONTRACT_CUBE = """
    SELECT grouping(plan_code, sales_channel, term_months)::INTEGER AS total_level,
           plan_code, sales_channel, term_months,
           count(*) AS n_contracts, count(DISTINCT customer_id) AS n_accounts,
           coalesce(sum(complaint_count), 0)::BIGINT AS n_complaints
    FROM service_contracts GROUP BY CUBE (plan_code, sales_channel, term_months) HAVING count(*) > 0
"""

ACTIVATIONS_BY_MONTH = """
    SELECT CASE grouping(activ_year, activ_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS total_level,
           activ_year, activ_month, count(*) AS n_rows, count(DISTINCT (co_id, cd_seqno)) AS n_devices,
           count(DISTINCT co_id) AS n_contracts, count(*) FILTER (cd_deactiv_date <= DATE '2022-03-04') AS n_ended
    FROM (SELECT *, year(cd_activ_date)::INTEGER AS activ_year, month(cd_activ_date)::INTEGER AS activ_month
          FROM device_mirror WHERE cd_activ_date IS NOT NULL)
    GROUP BY ROLLUP (activ_year, activ_month) HAVING count(*) > 0
"""

CONTRACT_SIZE_RANKS = """
    SELECT co_id, sales_channel, n_devices, rank() OVER by_size AS size_rank,
           dense_rank() OVER by_size AS dense_size_rank,
           percent_rank() OVER by_size AS rank_share,
           (ntile(4) OVER (PARTITION BY sales_channel ORDER BY n_devices DESC, co_id))::INTEGER AS quartile
    FROM (SELECT co_id, sales_channel, count(DISTINCT cd_seqno) AS n_devices
          FROM service_contracts LEFT JOIN device_mirror USING (co_id) GROUP BY ALL)
    WINDOW by_size AS (PARTITION BY sales_channel ORDER BY n_devices DESC)
"""

STATUS_TRANSITIONS = """
    WITH states AS (
        SELECT DISTINCT co_id, cd_seqno, upd_timestamp, cd_status,
               epoch(date_trunc('second', upd_timestamp))::BIGINT AS s
        FROM device_changes
        WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL AND cd_status IS NOT NULL
    ), transitions AS (
        SELECT lag(cd_status) OVER device AS from_status, cd_status AS to_status, s - lag(s) OVER device AS duration
        FROM states WINDOW device AS (PARTITION BY co_id, cd_seqno ORDER BY upd_timestamp, cd_status)
    )
    SELECT from_status, to_status, count(*) AS n_transitions, sum(duration)::BIGINT AS total_seconds,
           max(duration) AS max_seconds
    FROM transitions WHERE from_status IS NOT NULL GROUP BY ALL
"""

ACTIVATION_TRENDS = """
    SELECT co_id, cd_activ_date, n_activated, (sum(n_activated) OVER contract)::BIGINT AS running_total,
           (sum(n_activated) OVER (contract RANGE INTERVAL 29 DAYS PRECEDING))::BIGINT AS last_30_days,
           lead(cd_activ_date) OVER contract AS next_date
    FROM (SELECT co_id, cd_activ_date, count(DISTINCT cd_seqno) AS n_activated
          FROM device_mirror WHERE cd_activ_date IS NOT NULL GROUP BY ALL)
    WINDOW contract AS (PARTITION BY co_id ORDER BY cd_activ_date)
"""

STANDARDISED_ACCOUNTS = r"""
    SELECT customer_id, nullif(array_to_string(words, ' '), '') AS clean_name, lower(clean_name) AS name_key,
           words[1] AS first_word, length(clean_name)::INTEGER AS n_chars, substring(notes, 1, 40) AS note_preview,
           concat_ws(' ', address.postcode, address.city) AS postal_label
    FROM (SELECT *, regexp_extract_all(account_name, '[^ \t\r\n]+') AS words FROM billing_accounts)
"""

MONTHLY_CHARGES = """
    WITH billed AS (
        SELECT *, (DATE '2022-03-01' - greatest(co_signed_date, DATE '2022-02-01'))::INTEGER AS billed_days,
               (SELECT (monthly_fee * 100)::HUGEINT FROM rate_plans p
                WHERE p.plan_code = c.plan_code AND valid_from <= DATE '2022-02-28'
                  AND (valid_to IS NULL OR valid_to > DATE '2022-02-28')
                ORDER BY valid_from DESC LIMIT 1) AS fee_cents
        FROM service_contracts c WHERE co_signed_date <= DATE '2022-02-28'
    )
    SELECT co_id, billed_days,
           ((sign(scaled) * ((abs(scaled) + 140000) // 280000))::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2) AS charge,
           (co_signed_date + to_months(term_months))::DATE AS term_end
    FROM (SELECT *, fee_cents * billed_days * (10000 - coalesce(discount_pct * 100, 0)::HUGEINT) AS scaled FROM billed)
"""

CONTRACT_ADDONS = """
    WITH codes AS (
        SELECT co_id, upper(trim(entry, ' ')) AS code, count(*) AS n
        FROM (SELECT co_id, unnest(addons) AS entry FROM service_contracts) WHERE code <> '' GROUP BY ALL
    ), lists AS (
        SELECT co_id, list(code ORDER BY code) AS codes, first(code ORDER BY n DESC, code) AS top_addon
        FROM codes GROUP BY co_id
    )
    SELECT co_id, coalesce(len(addons), 0)::INTEGER AS n_entries, coalesce(codes, []) AS addon_set,
           list_contains(addon_set, 'ROAM') AS has_roaming, top_addon
    FROM service_contracts LEFT JOIN lists USING (co_id)
"""

ORDER_PARAMETERS = f"""
    SELECT entry.key AS param_name, entry.value AS param_value, count(*) AS n_orders,
           count(DISTINCT dealer) AS n_dealers
    FROM (
        SELECT j ->> '$.dealer.dealer_code' AS dealer,
               unnest(map_entries(json_transform(j -> '$.params', '"MAP(VARCHAR, VARCHAR)"'))) AS entry
        FROM ({ORDER_OBJECTS}) WHERE json_type(j, '$.params') = 'OBJECT'
    ) GROUP BY ALL
"""

CHANGES_IN_MIRROR_SCHEMA = f"""
    SELECT {SOURCE_LIST}, 'I' AS upd_cd_status, 'I' AS upd_cd_deactiv_date, 'I' AS action_flg
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
"""

LAST_CHANGE_PER_DEVICE = """
    SELECT DISTINCT co_id, cd_seqno, max(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno) AS last_change
    FROM device_changes
"""

SEQUENCE_HIGH_WATERMARKS = """
    SELECT * FROM (VALUES
        ('device_mirror', coalesce((SELECT max(row_num) FROM device_mirror), 0)),
        ('account_keys', coalesce((SELECT max(account_key) FROM account_keys), 0))
    ) AS marks(table_name, high_mark)
"""

CHANGES_WITH_LAST_CHANGE = """
    SELECT co_id, cd_seqno, cd_status, upd_timestamp,
           max(upd_timestamp) OVER (PARTITION BY co_id, cd_seqno) AS last_change
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
"""

TIED_LAST_CHANGES = f"""
    SELECT co_id, cd_seqno, upd_timestamp AS last_change, count(*) AS n_rows FROM ({LATEST_CHANGES}) GROUP BY ALL
"""

MIRROR_ROW_AGES = "SELECT row_num, co_id, cd_seqno, max(row_num) OVER () - row_num AS numbers_since FROM device_mirror"

EFFECTIVE_CHANGE_TIMES = """
    SELECT co_id, cd_seqno, coalesce(upd_timestamp, cd_activ_date::TIMESTAMP, TIMESTAMP '1900-01-01') AS effective_at,
           coalesce(cd_seqno + 1, 1) AS next_seqno
    FROM device_changes
"""
