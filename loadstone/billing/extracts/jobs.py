"""Staging jobs for the archived landing folders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, lit

from loadstone.billing.extracts.landing import LandingZone
from loadstone.billing.mirrors.jobs import device_mirror
from loadstone.billing.model import (
    BUSINESS_DAY,
    FIRST_RUN,
    RUN_ID_COLUMN,
    SECOND_RUN,
    THIRD_RUN,
)
from loadstone.functions.columns import column, exclude_columns
from loadstone.functions.text import format_as_text
from loadstone.mirror import refresh_job
from loadstone.operators.skew import spread
from loadstone.operators.transforms import union_with_labels
from loadstone.plans import packaged_job, run_job
from loadstone.sources import CatalogSource, FileSource
from loadstone.staging import (
    audit_files,
    read_lines,
    repeated_records,
    restore_files,
    stage_history,
    stage_with_quarantine,
)
from loadstone.staging.folders import DATE_FOLDER_GLOB
from loadstone.staging.loader import DEFAULT_LAYOUT, EXTRACT_FORMATS

DEVICE_FILES = "DEVICES_*"
DEVICE_SCHEMA = "devices.json"
REVISED_DEVICE_SCHEMA = "devices_v2.json"
ORDER_SCHEMA = "orders.json"
PREVIOUS_DAY = BUSINESS_DAY - timedelta(days=1)


def stage_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the business day's extracts into one table per manifest entry.

    The tables have different schemas, so each staged record is returned as a delimited string.
    """
    landing = LandingZone(spark, data_dir)
    landing.restore_manifest_schemas()
    landing.restore_extracts([BUSINESS_DAY])
    staged_entries = landing.stage(BUSINESS_DAY, FIRST_RUN)
    tables = {
        entry.table: CatalogSource(landing.database, entry.table).read(spark)
        for entry in staged_entries
    }
    return union_with_labels(
        "table_name", {name: _serialize_records(df) for name, df in tables.items()}
    )


def stage_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the first manifest entry (devices) for two days. The second load overwrites the first."""
    landing = LandingZone(spark, data_dir)
    landing.restore_manifest_schemas()
    landing.restore_extracts([PREVIOUS_DAY, BUSINESS_DAY])
    landing.stage(PREVIOUS_DAY, FIRST_RUN, last_line=1)
    (device_entry,) = landing.stage(BUSINESS_DAY, SECOND_RUN, last_line=1)
    return CatalogSource(landing.database, device_entry.table).read(spark)


def stage_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all pending load dates into a history table, then reprocess one of the dates."""
    landing = LandingZone(spark, data_dir)
    landing.restore_extracts()
    history = CatalogSource(landing.database, "stg_device_history")
    stage_args = (
        landing.data_folder,
        DEVICE_FILES,
        landing.restore_schema(DEVICE_SCHEMA),
        history.database,
        history.table,
    )
    stage_history(spark, *stage_args, run_id=FIRST_RUN)
    stage_history(spark, *stage_args, load_dates=[PREVIOUS_DAY], run_id=SECOND_RUN)
    return history.read(spark)


def stage_revised_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the device history, then a load whose schema adds a column. The column is null in earlier rows."""
    landing = LandingZone(spark, data_dir)
    history = CatalogSource(landing.database, "stg_device_history")

    def stage_devices(zone: LandingZone, schema_name: str, run_id: str) -> DataFrame:
        zone.restore_extracts()
        stage_args = (
            zone.data_folder,
            DEVICE_FILES,
            zone.restore_schema(schema_name),
            history.database,
            history.table,
        )
        stage_history(spark, *stage_args, run_id=run_id, add_columns=True)
        return history.read(spark)

    original_columns = stage_devices(landing, DEVICE_SCHEMA, FIRST_RUN).columns
    revised_landing = LandingZone(
        spark, data_dir, "revised_extract_lines", "revised_schema_files"
    )
    evolved_df = stage_devices(revised_landing, REVISED_DEVICE_SCHEMA, THIRD_RUN)
    return evolved_df.select(
        *original_columns, *exclude_columns(evolved_df.columns, original_columns)
    )


def quarantine_damaged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records from all folders and return the quarantined records with rejection reasons."""
    landing = LandingZone(spark, data_dir)
    lines = spread(landing.snapshot("extract_lines"))
    stage_with_quarantine(
        lines, landing.entries, landing.schemas, landing.database, run_id=FIRST_RUN
    )
    return CatalogSource(landing.database, "quarantine").read(spark)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its target table, record count and whether its header matches the schema."""
    landing = LandingZone(spark, data_dir)
    return audit_files(
        landing.snapshot("extract_lines"), landing.entries, landing.schemas
    )


def find_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's new, repeated and resent records to detect duplicate deliveries."""
    landing = LandingZone(spark, data_dir)
    return repeated_records(landing.snapshot("extract_lines"), landing.entries)


def number_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV files as numbered lines, the input format for the audit and quarantine steps."""
    landing = LandingZone(spark, data_dir)
    restore_files(landing.snapshot("extract_lines"), landing.data_folder, header=False)
    return read_lines(spark, landing.data_folder, header=False)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested order feed into two tables and return the order services table."""
    return stage_order_tables(spark, data_dir)["services"]


def stage_order_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Stage the order feed and return the stored ``orders``, ``services`` and ``rejected`` lines."""
    landing = LandingZone(spark, data_dir)
    landing.restore_order_feed()
    parameters = {
        "FEED_FOLDER": landing.data_folder,
        "SCHEMA_FILE": landing.restore_schema(ORDER_SCHEMA),
        "STAGING_DB": landing.database,
        "REJECT_FOLDER": landing.path("rejected_orders"),
    }
    run_job(
        spark, packaged_job(__package__, "stage_orders.json", parameters), FIRST_RUN
    )
    return {
        "orders": CatalogSource(landing.database, "stg_orders").read(spark),
        "services": CatalogSource(landing.database, "stg_order_services").read(spark),
        "rejected": FileSource(parameters["REJECT_FOLDER"]).read(spark),
    }


def daily_device_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end daily load: stage the device extracts, then upsert them into the mirror."""
    landing = LandingZone(spark, data_dir)
    landing.restore_manifest_schemas()
    landing.restore_extracts([BUSINESS_DAY])
    mirror_table = landing.mutable_copy("device_mirror")
    (device_entry,) = landing.stage(BUSINESS_DAY, FIRST_RUN, last_line=1)
    job = refresh_job(
        device_mirror(mirror_table),
        landing.database,
        device_entry.table,
        landing.create_database("copies"),
    )
    run_job(spark, job, SECOND_RUN)
    return mirror_table.read(spark)


def read_account_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all account extracts using their schema file. Malformed fields become null; no record is dropped."""
    landing = LandingZone(spark, data_dir)
    landing.restore_extracts()
    schema_file = landing.restore_schema("accounts.json")
    return DEFAULT_LAYOUT.source(
        landing.data_folder, f"{DATE_FOLDER_GLOB}/ACCOUNTS_*.csv", schema_file
    ).read(spark)


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order feed using its schema file, one row per line, and extract nested fields."""
    landing = LandingZone(spark, data_dir)
    landing.restore_order_feed()
    feed = FileSource(
        landing.data_folder,
        f"{DATE_FOLDER_GLOB}/*",
        "json",
        landing.restore_schema(ORDER_SCHEMA),
        timestamp_format=EXTRACT_FORMATS.timestamp,
    )
    return feed.read(spark).select(
        "order_id",
        "co_id",
        "order_type",
        "placed_at",
        "dealer.dealer_code",
        "dealer.channel",
        array_size("services").alias("n_services"),
        col("params")["memo"].alias("memo"),
    )


def _serialize_records(df: DataFrame) -> DataFrame:
    fields = df.drop(RUN_ID_COLUMN).schema
    values = [
        coalesce(format_as_text(column(field.name), field.dataType), lit("<null>"))
        for field in fields
    ]
    return df.select(concat_ws("|", *values).alias("record_text"), RUN_ID_COLUMN)
