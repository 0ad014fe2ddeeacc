"""No operator may send a hot key to one task, or read and shuffle far more rows than it needs.

A third of the input rows share one key. The session disables broadcast joins and lowers the skew
join threshold so that Spark plans these inputs as it would large tables. Per-task read metrics
come from the event log.
"""

import json

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadstone import MutableTable, build_session
from loadstone.billing.reports.jobs import accounts_and_contracts, enriched_changes
from loadstone.billing.sandbox import snapshot
from loadstone.billing.warehouse.jobs import load_device_facts
from loadstone.mirror import History
from loadstone.mirror.undo import overwritten_rows, still_in_force
from loadstone.operators import merge
from loadstone.operators.conform import conform_to_schema
from loadstone.operators.hierarchy import find_roots, subtree_totals
from loadstone.operators.latest import best_per_key, latest_per_key
from loadstone.operators.linking import linked_groups
from loadstone.operators.matching import (
    RangeMatch,
    PredicateMatch,
    KeyMatch,
    OverlapMatch,
)
from loadstone.operators.quality import frequent_values, late_arrivals, profile_columns
from loadstone.operators.sequence import number_rows
from loadstone.operators.timelines import as_of_join, value_periods
from loadstone.session import session_settings
from loadstone.staging import ManifestEntry, stage_with_quarantine
from loadstone.storage.scratch import materialize

N_ROWS = 90_000
HOT_ROWS = N_ROWS // 3
N_WIDE_ROWS, WIDTH = 3_000, 4_000

# Spark cannot split a hot key more finely than its input partitions, so file scans use this partition count too.
N_INPUT_PARTITIONS = 16

BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "64k"}

# Expressions that derive each billing table from the skewed rows. All other columns are null.
SKEWED_TABLES = {
    "device_changes": ["k AS co_id", "t AS cd_seqno"],
    "device_mirror": ["t AS row_num", "k AS co_id", "t AS cd_seqno"],
    "service_contracts": ["t AS co_id", "k AS customer_id"],
    "billing_accounts": ["t AS customer_id"],
    "account_keys": [
        "t AS account_key",
        "'BILLING' AS source_system",
        "t AS customer_id",
    ],
}


def copies(rows):
    """Make all rows of the hot key identical."""
    return rows.selectExpr("k", "k AS t")


def make_unique_key_rows(rows):
    return rows.filter("t % 2 = 0").selectExpr("t AS k", "t")


OPERATORS = {
    "latest_per_key": lambda rows: latest_per_key(copies(rows), "k", "t"),
    "best_per_key": lambda rows: best_per_key(copies(rows), "k", "t"),
    "number_rows": lambda rows: number_rows(copies(rows), "n", "k"),
    "upsert_into_hot_target": lambda rows: merge.upsert(
        copies(rows), make_unique_key_rows(rows), KeyMatch("k")
    ),
    "upsert_from_hot_source": lambda rows: merge.upsert(
        make_unique_key_rows(rows).filter("k > 0"), copies(rows), KeyMatch("k")
    ),
    "delete_by_condition": lambda rows: merge.delete(
        rows, rows, PredicateMatch("target.k = source.k")
    ),
    "delete_by_condition_with_time": lambda rows: merge.delete(
        rows,
        make_unique_key_rows(rows),
        PredicateMatch("target.k = source.k AND target.t >= source.t"),
    ),
    "delete_by_range": lambda rows: merge.delete(
        rows, rows.filter("t < 1000"), RangeMatch("k", "k", "t")
    ),
    "delete_by_overlap": lambda rows: merge.delete(
        copies(rows), copies(rows.filter("t < 9000")), OverlapMatch("k", "t")
    ),
    "conflicts": lambda rows: merge.conflicts(rows, rows, KeyMatch("k")),
    "as_of_join": lambda rows: as_of_join(
        copies(rows), rows.selectExpr("k", "-t AS at"), "k", "t", "at"
    ),
    "value_periods": lambda rows: value_periods(rows, "k", "t", "v", for_keys_in=rows),
    "late_arrivals": lambda rows: late_arrivals(rows, "k", "changed", "loaded"),
    "profile_columns": lambda rows: profile_columns(copies(rows)),
    "frequent_values": lambda rows: frequent_values(rows, "k", 0.01),
    "find_roots": lambda rows: find_roots(rows, "t", "k"),
    "subtree_totals": lambda rows: subtree_totals(rows, "t", "k", "v"),
    "linked_groups": lambda rows: linked_groups(rows, "t", "k"),
}


@pytest.fixture(scope="module")
def log_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def logged_spark(local_settings, log_folder):
    if active_session := SparkSession.getActiveSession():
        active_session.stop()
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.shuffle.compress": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.minPartitionNum": str(N_INPUT_PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.loadstone.minPieceRows": "2000",
    }
    session = build_session(
        "hot keys", master="local[*]", settings=local_settings | settings
    )
    yield session
    session.stop()


@pytest.fixture(scope="module")
def rows(logged_spark):
    return logged_spark.range(N_ROWS, numPartitions=N_INPUT_PARTITIONS).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k",
        "id AS t",
        "id % 2 AS v",
        "date_from_unix_date(CAST(id % 7 AS INT)) AS changed",
        "date_from_unix_date(CAST(id % 2 AS INT)) AS loaded",
    )


@pytest.fixture(scope="module")
def skewed_tables(logged_spark, rows, test_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for table, expressions in SKEWED_TABLES.items():
        schema = snapshot(logged_spark, str(test_data / "sf0.001"), table).schema
        conform_to_schema(rows.selectExpr(*expressions), schema).write.parquet(
            str(folder / f"{table}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def wide_rows(rows):
    """Return heavily padded rows, so that a key-only shuffle is far smaller than a full-row shuffle."""
    return materialize(
        rows.filter(f"t < {N_WIDE_ROWS}")
        .selectExpr("t", f"repeat('x', {WIDTH}) AS padding")
        .coalesce(1)
    )


@pytest.fixture
def task_ends(logged_spark, log_folder):
    """Run an action and return its SparkListenerTaskEnd events."""

    def collect_events(action):
        wait_for_events = (
            logged_spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
        )
        with next(log_folder.glob("local-*")).open() as log:
            wait_for_events()
            log.read()
            action()
            wait_for_events()
            return [
                json.loads(line)
                for line in log
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            ]

    return collect_events


@pytest.fixture
def shuffled_bytes(task_ends):
    return lambda action: sum(
        event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for event in task_ends(action)
    )


@pytest.fixture
def tasks_of(task_ends):
    """Run an action and return the input and shuffle read record counts for each task."""

    def measure(action):
        events = task_ends(action)
        scan_counts = [
            event["Task Metrics"]["Input Metrics"]["Records Read"] for event in events
        ]
        return scan_counts, [
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for event in events
        ]

    return measure


@pytest.fixture
def largest_task(tasks_of, rows):
    """Run an operator on the skewed rows and return the maximum number of shuffle records read by any task."""
    return lambda operator: max(
        tasks_of(lambda: operator(rows).write.format("noop").mode("overwrite").save())[
            1
        ]
    )


def test_task_metrics_detect_skew_in_naive_window(largest_task):
    assert (
        largest_task(
            lambda rows: rows.selectExpr("lag(v) OVER (PARTITION BY k ORDER BY t)")
        )
        >= HOT_ROWS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_avoid_hot_key_skew(largest_task, name):
    assert largest_task(OPERATORS[name]) < HOT_ROWS / 3


@pytest.mark.parametrize(
    "job", [enriched_changes, accounts_and_contracts, load_device_facts]
)
def test_sql_joins_split_hot_key(logged_spark, largest_task, skewed_tables, job):
    assert largest_task(lambda _: job(logged_spark, skewed_tables)) < HOT_ROWS / 3


@pytest.mark.parametrize("change", [MutableTable.upsert, MutableTable.delete])
@pytest.mark.parametrize(
    "match",
    [KeyMatch("t"), PredicateMatch("target.t = source.t")],
    ids=["keys", "condition"],
)
def test_small_merge_does_not_shuffle_target(
    logged_spark, tasks_of, rows, tmp_path, change, match
):
    table = MutableTable(logged_spark, str(tmp_path), "large")
    table.append(rows)
    source_df = materialize(rows.filter(f"t % {N_ROWS // 100} = 0").coalesce(1))
    with session_settings(logged_spark, BROADCAST_SETTINGS):
        _, shuffle_counts = tasks_of(lambda: change(table, source_df, match))
    assert sum(shuffle_counts) < N_ROWS / 100


@pytest.mark.parametrize("change", [MutableTable.replace, MutableTable.delete])
def test_large_merge_shuffles_only_keys(
    logged_spark, shuffled_bytes, wide_rows, tmp_path, change
):
    table = MutableTable(logged_spark, str(tmp_path), "wide")
    table.append(wide_rows)
    assert (
        shuffled_bytes(
            lambda: change(table, wide_rows.filter("t % 2 = 0"), KeyMatch("t"))
        )
        < N_WIDE_ROWS * WIDTH / 10
    )


def test_large_upsert_shuffles_only_keys(
    logged_spark, shuffled_bytes, wide_rows, tmp_path
):
    table = MutableTable(logged_spark, str(tmp_path), "wide")
    table.append(wide_rows.union(wide_rows.filter("t = 0")))
    with session_settings(logged_spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert (
            shuffled_bytes(lambda: table.upsert(wide_rows, KeyMatch("t")))
            < N_WIDE_ROWS * WIDTH / 10
        )
    assert table.read().count() == N_WIDE_ROWS + 1


def test_undo_entry_lookup_avoids_full_table_shuffle(shuffled_bytes, wide_rows):
    mirror_df = materialize(
        wide_rows.selectExpr("*", "t AS row_num", "'run1' AS file_id")
    )
    batch_df = materialize(mirror_df.filter("t % 50 = 0"))
    max_bytes = N_WIDE_ROWS * WIDTH / 10
    assert (
        shuffled_bytes(lambda: materialize(overwritten_rows(batch_df, mirror_df, "t")))
        < max_bytes
    )
    assert (
        shuffled_bytes(lambda: still_in_force(mirror_df, batch_df, "t", "run1"))
        < max_bytes
    )


def test_history_update_scans_all_changes_once(logged_spark, tasks_of, rows, tmp_path):
    history = History(
        MutableTable(logged_spark, str(tmp_path), "history"), "k", "t", "v"
    )
    all_changes_df = materialize(rows)
    new_changes_df = materialize(rows.filter("k BETWEEN 1 AND 100").coalesce(1))
    history.build(new_changes_df)
    with session_settings(logged_spark, BROADCAST_SETTINGS):
        scan_counts, _ = tasks_of(
            lambda: history.update(new_changes_df, all_changes_df)
        )
    assert sum(scan_counts) < 1.1 * N_ROWS


def test_quarantine_does_not_rescan_archive_per_table(logged_spark, tasks_of, rows):
    expressions = [
        "loaded AS load_date",
        "concat('T', t % 6) AS file_name",
        "t AS line_no",
        "string(k) AS line_text",
    ]
    lines_df = materialize(rows.selectExpr(*expressions).coalesce(2))
    entries = [
        ManifestEntry(index, "", f"staged_{index}", f"T{index}*", "schema")
        for index in range(6)
    ]
    schemas = {"schema": StructType.fromDDL("k INT")}
    scan_counts, _ = tasks_of(
        lambda: stage_with_quarantine(lines_df, entries, schemas, "default")
    )
    assert sum(scan_counts) <= 4 * N_ROWS
