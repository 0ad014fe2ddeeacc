"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations

from loadstone.billing.model import SOURCE_COLUMNS

SOURCE_LIST = ", ".join(SOURCE_COLUMNS)

_DEDUP_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("upd_timestamp", *SOURCE_COLUMNS[2:])
)
_ASCENDING_ORDER = ", ".join(f"{name} NULLS FIRST" for name in SOURCE_COLUMNS)
_MAX_ROW_NUM = "(SELECT coalesce(max(row_num), 0) FROM device_mirror)"

LATEST_CHANGES = """
    SELECT * FROM device_changes WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY co_id, cd_seqno ORDER BY upd_timestamp DESC NULLS LAST) = 1
"""

LATEST_MIRROR_ROWS = """
    SELECT * FROM device_mirror QUALIFY row_number() OVER (PARTITION BY co_id, cd_seqno ORDER BY row_num DESC) = 1
"""


def latest_per_device_sql(relation: str) -> str:
    """Return SQL that deduplicates ``relation`` to the latest row per device, breaking ties deterministically."""
    return f"""
        SELECT {SOURCE_LIST} FROM {relation} WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY co_id, cd_seqno ORDER BY {_DEDUP_ORDER}) = 1
    """


def mirror_columns_sql(row_num: str, run_id: str) -> str:
    return f"""
        CAST({row_num} AS BIGINT) AS row_num, co_id, cd_seqno, cd_activ_date, cd_deactiv_date, port_id, cd_sm_num,
        cd_status, 'I' AS upd_cd_status, 'I' AS upd_cd_deactiv_date, upd_timestamp, cd_userlastmod,
        'I' AS action_flg, {run_id} AS file_id
    """


def numbered_batch_sql(source_sql: str, run_id: str, after: str = _MAX_ROW_NUM) -> str:
    row_num = f"{after} + row_number() OVER (ORDER BY {_ASCENDING_ORDER})"
    return f"SELECT {mirror_columns_sql(row_num, repr(run_id))} FROM ({source_sql})"


def upserted_mirror_sql(batch_sql: str) -> str:
    """Return SQL for the device mirror after upserting the rows from ``batch_sql``."""
    return f"""
        WITH batch AS ({batch_sql})
        SELECT m.* FROM device_mirror m ANTI JOIN batch b ON m.co_id = b.co_id AND m.cd_seqno = b.cd_seqno
        UNION ALL
        SELECT b.* FROM batch b LEFT JOIN device_mirror m ON m.co_id = b.co_id AND m.cd_seqno = b.cd_seqno
    """
