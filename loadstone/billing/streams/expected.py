"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from loadstone.billing.expected import SOURCE_LIST, latest_per_device_sql
from loadstone.billing.extracts.expected import DEVICE_RECORDS

STREAMED_DEVICE_RECORDS = DEVICE_RECORDS

DEVICE_STATES = latest_per_device_sql(
    "(SELECT * FROM device_mirror UNION ALL BY NAME SELECT * FROM device_changes)"
)

DISTINCT_CHANGES = f"SELECT DISTINCT {SOURCE_LIST} FROM device_changes"

HOURLY_COUNTS = """
    SELECT date_trunc('hour', upd_timestamp) AS hour_start, upper(trim(cd_status, ' ')) AS cd_status,
           count(*) AS n_changes, max(load_date) AS last_load
    FROM device_changes WHERE upd_timestamp IS NOT NULL GROUP BY 1, 2
"""
