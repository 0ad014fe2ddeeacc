"""Expected results of the CDC operators, as DuckDB SQL."""

from loadstone.billing.expected import (
    LATEST_MIRROR_ROWS,
    LATEST_CHANGES,
    latest_per_device_sql,
)
from loadstone.billing.model import SOURCE_COLUMNS

LATEST_DEVICE_CHANGES = LATEST_CHANGES

_TABLE_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in (*SOURCE_COLUMNS, "file_id", "load_date")
)

NUMBERED_CHANGES = f"""
    SELECT (SELECT coalesce(max(row_num), 0) FROM device_mirror)
           + row_number() OVER (ORDER BY {_TABLE_ORDER}) AS row_num, *
    FROM device_changes
"""

NUMBERED_DEVICES = """
    SELECT row_number() OVER (ORDER BY co_id, cd_seqno) AS device_no, co_id, cd_seqno
    FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL GROUP BY co_id, cd_seqno
"""


def _change_flag_sql(*columns: str) -> str:
    change_condition = " OR ".join(
        f"(s.{name} IS DISTINCT FROM m.{name})" for name in columns
    )
    return f"CASE WHEN m.row_num IS NULL THEN 'I' WHEN {change_condition} THEN 'U' ELSE 'N' END"


DEVICE_FLAGS = f"""
    SELECT co_id, cd_seqno, {_change_flag_sql("cd_status")} AS upd_cd_status, {_change_flag_sql("cd_deactiv_date")} AS upd_cd_deactiv_date,
           {_change_flag_sql("cd_activ_date", "cd_deactiv_date", "port_id", "cd_sm_num", "cd_status")} AS action_flg
    FROM ({latest_per_device_sql("device_changes")}) s LEFT JOIN ({LATEST_MIRROR_ROWS}) m USING (co_id, cd_seqno)
"""

_COLUMN_DIFFS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
    for name in SOURCE_COLUMNS[2:]
)

MISMATCHED_DEVICES = f"""
    SELECT * FROM (
        SELECT co_id, cd_seqno,
               CASE WHEN m.co_id IS NULL THEN 'only_staged' WHEN s.co_id IS NULL THEN 'only_mirror'
                    ELSE 'differs' END AS verdict,
               if(verdict = 'differs', concat_ws(',', {_COLUMN_DIFFS}), NULL) AS differing_columns
        FROM ({latest_per_device_sql("device_changes")}) s FULL JOIN ({LATEST_MIRROR_ROWS}) m USING (co_id, cd_seqno)
    ) WHERE differing_columns IS DISTINCT FROM ''
"""

STATUS_HISTORY = """
    WITH instants AS (
        SELECT co_id, cd_seqno, upd_timestamp AS valid_from, max(upper(trim(cd_status, ' '))) AS status
        FROM device_changes
        WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL AND upd_timestamp IS NOT NULL AND cd_status IS NOT NULL
        GROUP BY ALL
    ), starts AS (
        SELECT * FROM instants
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY co_id, cd_seqno ORDER BY valid_from)
    )
    SELECT co_id, cd_seqno, row_number() OVER device AS version_no, status AS cd_status, valid_from,
           lead(valid_from) OVER device AS valid_to
    FROM starts WINDOW device AS (PARTITION BY co_id, cd_seqno ORDER BY valid_from)
"""

STATES_AT_DELETE = """
    WITH versions AS (
        SELECT co_id, cd_seqno, upd_timestamp, max(cd_status) AS cd_status
        FROM (SELECT * FROM device_mirror UNION ALL BY NAME SELECT * FROM device_changes)
        WHERE upd_timestamp IS NOT NULL GROUP BY co_id, cd_seqno, upd_timestamp
    )
    SELECT d.co_id, d.cd_seqno, d.deleted_at, v.upd_timestamp, v.cd_status
    FROM device_deletes d
    ASOF LEFT JOIN versions v ON d.co_id = v.co_id AND d.cd_seqno = v.cd_seqno AND d.deleted_at >= v.upd_timestamp
"""
