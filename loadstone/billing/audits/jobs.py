"""Volume, freshness, lineage and integrity checks on the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loadstone.billing.model import CHANGE_TIME, DEVICE_KEY, RUN_ID_COLUMN
from loadstone.billing.sandbox import snapshot
from loadstone.functions.times import epoch_seconds, start_of_day
from loadstone.operators import quality
from loadstone.operators.transforms import union_with_labels

# Rule name -> (child table, foreign key, parent table, primary key).
FOREIGN_KEYS = {
    "change_contract": ("device_changes", "co_id", "service_contracts", "co_id"),
    "contract_account": (
        "service_contracts",
        "customer_id",
        "billing_accounts",
        "customer_id",
    ),
    "contract_plan": ("service_contracts", "plan_code", "rate_plans", "plan_code"),
    "account_parent": (
        "billing_accounts",
        "parent_id",
        "billing_accounts",
        "customer_id",
    ),
}
STAMPED_TABLES = ("device_changes", "device_mirror", "account_keys")


def late_changes_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's late and out-of-order changes, which could overwrite newer mirror rows."""
    return quality.late_arrivals(
        snapshot(spark, data_dir, "device_changes"),
        DEVICE_KEY,
        CHANGE_TIME,
        "load_date",
    )


def trace_rows_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per table and run, with each run's start time and process ID."""
    runs = {
        table: quality.count_rows_per_run(
            snapshot(spark, data_dir, table), RUN_ID_COLUMN
        )
        for table in STAMPED_TABLES
    }
    return union_with_labels("table_name", runs)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, minimum and maximum of each column of the staged changes."""
    return quality.profile_columns(snapshot(spark, data_dir, "device_changes"))


def find_dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values before they reach the warehouse."""
    table_names = {
        table
        for child, _, parent, _ in FOREIGN_KEYS.values()
        for table in (child, parent)
    }
    tables = {name: snapshot(spark, data_dir, name) for name in table_names}
    orphans_by_rule = {
        rule: quality.find_orphan_keys(
            tables[child], foreign_key, tables[parent], primary_key
        )
        for rule, (child, foreign_key, parent, primary_key) in FOREIGN_KEYS.items()
    }
    return union_with_labels("rule_name", orphans_by_rule)


def estimate_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contract, device and SIM serial counts per load, shuffling only sketches."""
    return (
        snapshot(spark, data_dir, "device_changes")
        .groupBy("load_date")
        .agg(
            count("*").alias("n_rows"),
            quality.estimate_distinct_count("co_id").alias("approx_contracts"),
            quality.estimate_distinct_count(DEVICE_KEY).alias("approx_devices"),
            quality.estimate_distinct_count("cd_sm_num").alias("approx_serials"),
        )
    )


def estimate_load_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the lag between a change and its load."""
    lag = epoch_seconds(start_of_day(col("load_date"))) - epoch_seconds(
        col(CHANGE_TIME)
    )
    changes_with_lag = snapshot(spark, data_dir, "device_changes").withColumn(
        "lag_seconds", lag
    )
    return quality.estimate_percentiles(
        changes_with_lag, "load_date", "lag_seconds", [50, 90, 99]
    )


def find_hot_contracts(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find contracts that are hot keys in the change feed, a sign that the source emits excessive updates."""
    hot_keys = quality.frequent_values(
        snapshot(spark, data_dir, "device_changes"), "co_id", min_share
    )
    return hot_keys.withColumnRenamed("n_rows", "approx_rows")
