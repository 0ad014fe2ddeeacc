"""Run IDs for tracing each stored row to the run that wrote it.

An ID consists of digits only: two for the year, three for the day of the year, five for the second
of the day, and five to seven for the process ID. IDs therefore sort by run start time.
"""

from __future__ import annotations

import os
import threading
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit, make_date, struct, timestamp_add, when

from loadstone.functions.times import SECONDS_PER_DAY, start_of_day

_RUN_ID_PATTERN = r"\A[0-9]{15,17}\z"

_run_id_lock = threading.Lock()
_last_issued = datetime.min


def format_run_id(started_at: datetime, process_id: int) -> str:
    since_midnight = started_at - started_at.replace(hour=0, minute=0, second=0)
    return f"{started_at:%y%j}{since_midnight.seconds:05d}{process_id:05d}"


def new_run_id() -> str:
    """Generate a run ID from the current time. Calls in the same second use successive seconds to stay unique."""
    global _last_issued
    with _run_id_lock:
        _last_issued = max(
            datetime.now().replace(microsecond=0), _last_issued + timedelta(seconds=1)
        )
        return format_run_id(_last_issued, os.getpid())


def decode_run_id(run_id: Column) -> Column:
    """Return a struct of ``started_at`` and ``process_id``, or null if the run ID is invalid."""

    def extract_int(position: int, length: int) -> Column:
        return when(
            run_id.rlike(_RUN_ID_PATTERN),
            run_id.substr(position, length).try_cast("int"),
        )

    year = extract_int(1, 2) + 2000
    second_of_day = extract_int(6, 5)
    run_date = date_add(make_date(year, lit(1), lit(1)), extract_int(3, 3) - 1)
    decoded = struct(
        timestamp_add("SECOND", second_of_day, start_of_day(run_date)).alias(
            "started_at"
        ),
        extract_int(11, 7).cast("bigint").alias("process_id"),
    )
    return when((F.year(run_date) == year) & (second_of_day < SECONDS_PER_DAY), decoded)
