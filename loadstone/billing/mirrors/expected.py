"""Expected results of the mirror jobs, as DuckDB SQL."""

from loadstone.billing.expected import (
    LATEST_CHANGES,
    latest_per_device_sql,
    upserted_mirror_sql,
    mirror_columns_sql,
    numbered_batch_sql,
)
from loadstone.billing.model import FIRST_RUN, SECOND_RUN

DEVICE_BATCH = numbered_batch_sql(latest_per_device_sql("device_changes"), SECOND_RUN)

REFRESHED_MIRROR = upserted_mirror_sql(DEVICE_BATCH)

MIRROR_AND_COPY = f"""
    SELECT stored_in, row_num, co_id, cd_seqno, cd_status, upd_timestamp, file_id
    FROM (SELECT 'mirror' AS stored_in, * FROM ({REFRESHED_MIRROR}) UNION ALL SELECT 'copy', * FROM ({DEVICE_BATCH}))
"""

FIRST_LOADED_MIRROR = numbered_batch_sql(LATEST_CHANGES, SECOND_RUN, after="0")

_NEWER_CHANGES = f"""
    SELECT * FROM ({latest_per_device_sql("device_changes")}) c
    WHERE NOT EXISTS (
        SELECT 1 FROM device_mirror m
        WHERE m.co_id = c.co_id AND m.cd_seqno = c.cd_seqno
          AND (c.upd_timestamp IS NULL OR m.upd_timestamp >= c.upd_timestamp)
    )
"""

MIRROR_WITH_NEWER_CHANGES = upserted_mirror_sql(
    numbered_batch_sql(_NEWER_CHANGES, SECOND_RUN)
)

_ROW_NUM_ACROSS_LOADS = """
    (SELECT coalesce(max(row_num), 0) FROM device_mirror) + row_number() OVER (ORDER BY load_day, co_id, cd_seqno)
"""

REPLAYED_MIRROR = upserted_mirror_sql(f"""
    SELECT {mirror_columns_sql(_ROW_NUM_ACROSS_LOADS, "strftime(load_day, '%y%j') || '1080004712'")}
    FROM (SELECT DISTINCT load_date AS load_day FROM device_changes),
         LATERAL ({latest_per_device_sql("(SELECT * FROM device_changes WHERE load_date = load_day)")})
    QUALIFY load_day = max(load_day) OVER (PARTITION BY co_id, cd_seqno)
""")

_EARLIER_LOADS = "(SELECT * FROM device_changes WHERE load_date < (SELECT max(load_date) FROM device_changes))"
_LAST_LOAD = "(SELECT * FROM device_changes WHERE load_date = (SELECT max(load_date) FROM device_changes))"
_MAX_ROW_NUM_AFTER_FIRST_RUN = f"""
    (SELECT coalesce(max(row_num), 0) FROM device_mirror) + (SELECT count(*) FROM ({latest_per_device_sql(_EARLIER_LOADS)}))
"""

MIRROR_WITHOUT_FIRST_REFRESH = upserted_mirror_sql(
    numbered_batch_sql(
        latest_per_device_sql(_LAST_LOAD), SECOND_RUN, _MAX_ROW_NUM_AFTER_FIRST_RUN
    )
)

MIRROR_AFTER_DELETES = f"""
    SELECT * FROM ({REFRESHED_MIRROR}) m
    WHERE NOT EXISTS (
        SELECT 1 FROM device_deletes d
        WHERE d.co_id = m.co_id AND d.cd_seqno = m.cd_seqno AND d.deleted_at IS NOT NULL
          AND (m.upd_timestamp IS NULL OR d.deleted_at >= m.upd_timestamp)
    )
"""

EVENT_MIRROR = f"""
    WITH picked AS (
        SELECT *, if(ts < TIMESTAMP '2024-01-04', '{FIRST_RUN}', '{SECOND_RUN}') AS file_id
        FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY file_id, user_id, event_type
            ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
        ) = 1
    )
    SELECT row_number() OVER (ORDER BY file_id, user_id, event_type) AS row_num,
           user_id, event_type, ts, event_id, value, props, file_id
    FROM picked QUALIFY file_id = max(file_id) OVER (PARTITION BY user_id, event_type)
"""
