"""Expected table contents after the merge jobs, as DuckDB SQL."""

from loadstone.billing.expected import LATEST_MIRROR_ROWS, LATEST_CHANGES, SOURCE_LIST
from loadstone.billing.model import FIRST_RUN, SECOND_RUN

DEDUPLICATED_MIRROR = LATEST_MIRROR_ROWS

CONTRACT_SUMMARIES = f"""
    WITH summaries AS (
        SELECT co_id, count(*) AS n_changes, max(upd_timestamp) AS last_change, run AS file_id
        FROM (SELECT *, if(load_date = max(load_date) OVER (), '{SECOND_RUN}', '{FIRST_RUN}') AS run
              FROM device_changes)
        GROUP BY co_id, run
    )
    SELECT * FROM summaries QUALIFY co_id IS NULL OR file_id = max(file_id) OVER (PARTITION BY co_id)
"""

USER_TOTALS = """
    SELECT cd_userlastmod, cd_status, count(*) AS n_changes, count(DISTINCT load_date) AS n_loads,
           max(upd_timestamp) AS last_change, max(load_date) AS last_load
    FROM device_changes GROUP BY ALL
"""

AMBIGUOUS_DEVICES = f"""
    WITH versions AS (SELECT {SOURCE_LIST}, count(*) AS n FROM ({LATEST_CHANGES}) GROUP BY ALL),
         stored AS (SELECT co_id, cd_seqno, count(*) AS n_mirror_rows FROM device_mirror GROUP BY ALL)
    SELECT co_id, cd_seqno, sum(n)::BIGINT AS n_source_rows, count(*) AS n_versions, n_mirror_rows
    FROM versions JOIN stored USING (co_id, cd_seqno)
    GROUP BY co_id, cd_seqno, n_mirror_rows HAVING sum(n) > 1
"""

MIRROR_WITHOUT_DELETED_DEVICES = (
    "SELECT m.* FROM device_mirror m ANTI JOIN device_deletes USING (co_id, cd_seqno)"
)

MIRROR_WITHOUT_RETIRED_PORTS = """
    SELECT * FROM device_mirror
    WHERE NOT EXISTS (
        SELECT 1 FROM port_ranges WHERE retired_date <= DATE '2022-03-04' AND port_id BETWEEN first_port AND last_port
    )
"""

ROLLED_BACK_CHANGES = """
    SELECT if(file_id = max(file_id) OVER (), 'archive', 'table') AS stored_in, * FROM device_changes
"""

REISSUED_PORT_BLOCKS = """
    WITH stored AS MATERIALIZED (SELECT *, row_number() OVER () AS t FROM port_ranges),
         reissued AS MATERIALIZED (SELECT *, row_number() OVER () AS s FROM port_range_updates),
         pairs AS (
             SELECT t, s, count(*) OVER (PARTITION BY t) > 1 AS is_ambiguous
             FROM stored a JOIN reissued b
               ON a.first_port <= a.last_port AND b.first_port <= b.last_port
              AND a.first_port <= b.last_port AND b.first_port <= a.last_port
         ),
         held AS (SELECT s FROM pairs WHERE is_ambiguous)
    SELECT 'table' AS stored_in, * EXCLUDE (t) FROM stored
    WHERE t NOT IN (SELECT t FROM pairs WHERE s NOT IN (SELECT s FROM held))
    UNION ALL
    SELECT 'table', r.* EXCLUDE (s) FROM reissued r LEFT JOIN pairs p ON p.s = r.s WHERE r.s NOT IN (SELECT s FROM held)
    UNION ALL
    SELECT 'held', * EXCLUDE (s) FROM reissued WHERE s IN (SELECT s FROM held)
"""
