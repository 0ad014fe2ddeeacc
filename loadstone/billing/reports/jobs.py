"""Each report is a job that reads table snapshots, runs SQL steps and returns the final result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from loadstone.billing.model import BUSINESS_DAY, CHANGE_TIME, DEVICE_KEY
from loadstone.billing.sandbox import snapshot_source
from loadstone.operators.ranges import range_cells, value_cells
from loadstone.operators.skew import cut_hot_keys, spread
from loadstone.plans import Input, Job, OperatorStep, SqlStep, Step, compute_tables
from loadstone.storage.scratch import materialize


def operator_shutoffs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 2, 22),
    last_day: date = date(2022, 2, 28),
) -> DataFrame:
    """List the suspensions and deactivations made by operators or unknown users in the date range."""
    return _run_report(
        spark,
        data_dir,
        "operator_shutoffs",
        ["device_changes"],
        FIRST_DAY=first_day,
        LAST_DAY=last_day,
    )


def valuable_accounts_with_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts with a churned contract and a credit limit above their segment's average."""
    return _run_report(
        spark,
        data_dir,
        "valuable_accounts_with_churn",
        ["billing_accounts", "service_contracts"],
    )


def enriched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with its contract and account attributes."""
    return _run_report(
        spark,
        data_dir,
        "enriched_changes",
        ["device_changes", "service_contracts", "billing_accounts"],
    )


def accounts_and_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join accounts to contracts, keeping unmatched rows from both sides."""
    return _run_report(
        spark,
        data_dir,
        "accounts_and_contracts",
        ["billing_accounts", "service_contracts"],
    )


def changed_undeleted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mirror rows of devices that have a staged change and are not in the delete feed."""
    return _run_report(
        spark,
        data_dir,
        "changed_undeleted_devices",
        ["device_mirror", "device_changes", "device_deletes"],
    )


def port_range_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the utilisation of each port range."""
    bounds = {"low": "first_port", "high": "last_port"}
    steps = [
        _load_sql_step("port_usage"),
        OperatorStep(
            "port_cells",
            value_cells,
            ["port_usage", "port_ranges"],
            {"value": "port_id", **bounds},
        ),
        OperatorStep("range_cells", range_cells, ["port_ranges"], bounds),
    ]
    return _run_report(
        spark, data_dir, "port_range_usage", ["port_ranges", "device_mirror"], steps
    )


def prices_at_signing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the plan price that was valid when each contract was signed."""
    return _run_report(
        spark, data_dir, "prices_at_signing", ["service_contracts", "rate_plans"]
    )


def port_clashes(
    spark: SparkSession, data_dir: str, crowded_above: int = 32
) -> DataFrame:
    """Find pairs of distinct devices assigned to the same port during overlapping periods.

    Ports with more than ``crowded_above`` periods use a different join strategy, with the same result.
    """
    bounds = {"low": "first_day", "high": "last_day"}
    steps = [
        _load_sql_step("shared_port_periods"),
        OperatorStep("periods", materialize, ["shared_port_periods"]),
        SqlStep("crowded", "SELECT * FROM periods WHERE is_crowded"),
        OperatorStep("held_cells", range_cells, ["crowded"], bounds),
        OperatorStep(
            "start_cells",
            value_cells,
            ["crowded", "crowded"],
            {"value": "first_day", **bounds},
        ),
    ]
    return _run_report(
        spark,
        data_dir,
        "port_clashes",
        ["device_mirror"],
        steps,
        CROWDED_ABOVE=crowded_above,
    )


def state_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged and mirrored device states using set and multiset operations."""
    return _run_report(
        spark, data_dir, "state_set_comparison", ["device_changes", "device_mirror"]
    )


def busiest_devices(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Rank the devices with the most change records."""
    return _run_report(
        spark, data_dir, "busiest_devices", ["device_changes"], PLACES=places
    )


def newest_devices_per_contract(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank each contract's most recently activated devices."""
    return _run_report(
        spark, data_dir, "newest_devices_per_contract", ["device_mirror"], PLACES=places
    )


def contract_change_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each contract's changes, with the mean, exact median and standard deviation of device age."""
    return _run_report(
        spark, data_dir, "contract_change_statistics", ["device_changes"]
    )


def contract_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts over every combination of plan, channel and term."""
    return _run_report(spark, data_dir, "contract_cube", ["service_contracts"])


def activations_by_month(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DAY
) -> DataFrame:
    """Count activations by month, with year subtotals and a grand total."""
    return _run_report(
        spark, data_dir, "activations_by_month", ["device_mirror"], AS_OF=as_of
    )


def contract_size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contracts by their number of devices within each sales channel."""
    settings = {"keys": "sales_channel", "order_by": "co_id"}
    split_step = OperatorStep(
        "contracts_in_pieces", cut_hot_keys, ["service_contracts"], settings
    )
    return _run_report(
        spark,
        data_dir,
        "contract_size_ranks",
        ["service_contracts", "device_mirror"],
        [split_step],
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of device status transitions."""
    settings = {"keys": DEVICE_KEY, "order_by": [CHANGE_TIME, "cd_status"]}
    split_step = OperatorStep(
        "changes_in_pieces", cut_hot_keys, ["device_changes"], settings
    )
    return _run_report(
        spark, data_dir, "status_transitions", ["device_changes"], [split_step]
    )


def activation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running total and a rolling 30-day total of activations for each contract."""
    return _run_report(spark, data_dir, "activation_trends", ["device_mirror"])


def standardised_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise account names, notes and addresses for the warehouse."""
    return _run_report(spark, data_dir, "standardised_accounts", ["billing_accounts"])


def monthly_charges(
    spark: SparkSession, data_dir: str, month: date = date(2022, 2, 1)
) -> DataFrame:
    """Calculate each contract's prorated monthly charge, rounded to the cent, and its term end date."""
    return _run_report(
        spark,
        data_dir,
        "monthly_charges",
        ["service_contracts", "rate_plans"],
        MONTH=month,
    )


def contract_addons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and deduplicate each contract's add-on services, and check whether they include roaming."""
    return _run_report(spark, data_dir, "contract_addons", ["service_contracts"])


def order_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the free-form parameters in the raw orders, and count the dealers that use each."""
    repartition_step = OperatorStep("order_lines", spread, ["order_feed_lines"])
    return _run_report(
        spark, data_dir, "order_parameters", ["order_feed_lines"], [repartition_step]
    )


def changes_in_mirror_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview every change that has a non-null device key, with the mirror's constant flags added."""
    return _run_report(spark, data_dir, "changes_in_mirror_shape", ["device_changes"])


def last_change_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest change timestamp. Keys containing nulls also form groups."""
    return _run_report(spark, data_dir, "last_change_per_device", ["device_changes"])


def sequence_high_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high watermark of each table's sequence column, or 0 for an empty table."""
    return _run_report(
        spark, data_dir, "sequence_high_marks", ["device_mirror", "account_keys"]
    )


def changes_with_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device's latest change timestamp to each change, to show which are superseded."""
    last_change_step = _load_sql_step("last_change_per_device")
    return _run_report(
        spark,
        data_dir,
        "changes_with_last_change",
        ["device_changes"],
        [last_change_step],
    )


def tied_last_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows tied for each device's latest change timestamp, even when that timestamp is null."""
    return _run_report(
        spark,
        data_dir,
        "tied_last_changes",
        ["device_changes"],
        [_load_sql_step("last_change_per_device")],
    )


def mirror_row_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many sequence numbers have been issued since each mirror row was last written."""
    return _run_report(spark, data_dir, "mirror_row_ages", ["device_mirror"])


def effective_change_times(
    spark: SparkSession, data_dir: str, unknown_time: str = "1900-01-01 00:00:00"
) -> DataFrame:
    """Return each change's effective timestamp (defaulting to its activation date) and next device sequence number."""
    return _run_report(
        spark,
        data_dir,
        "effective_change_times",
        ["device_changes"],
        UNKNOWN_TIME=unknown_time,
    )


def _run_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tables: Sequence[str],
    before: Sequence[Step] = (),
    **parameters: object,
) -> DataFrame:
    inputs = [Input(table, snapshot_source(data_dir, table)) for table in tables]
    return compute_tables(
        spark, Job(name, inputs, [*before, _load_sql_step(name)], parameters=parameters)
    )[name]


def _load_sql_step(name: str) -> SqlStep:
    return SqlStep(
        name, (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    )
