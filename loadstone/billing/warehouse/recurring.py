"""Recurring warehouse loads that resume incrementally from the target's current state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from loadstone.billing.extracts.landing import LandingZone
from loadstone.billing.model import FIRST_RUN, SECOND_RUN, THIRD_RUN
from loadstone.billing.sandbox import Sandbox, snapshot_source
from loadstone.operators.latest import best_per_key
from loadstone.operators.loads import is_latest_load
from loadstone.operators.transforms import union_with_labels
from loadstone.plans import packaged_job, run_job
from loadstone.sources import CatalogSource, FileSource, read_schema
from loadstone.staging import read_lines
from loadstone.staging.folders import list_pending_load_dates
from loadstone.staging.validation import validate_records
from loadstone.targets import CatalogTarget, FileTarget

CONTRACT_FILES = "CONTRACTS_*.csv"
CONTRACT_SNAPSHOT_DATE = date(2022, 3, 1)
CONTRACT_DIMENSION_COLUMNS = """
    contract_key BIGINT, co_id BIGINT, customer_id BIGINT, plan_code STRING, valid_from DATE, valid_to DATE
"""


def load_new_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental job three times and return the rows in its history table and export folder.

    The first run picks up the earlier loads, the second picks up the latest load, and the third is a no-op.
    """
    sandbox = Sandbox(spark, data_dir)
    changes_df = sandbox.snapshot("device_changes")
    export_source = FileSource(sandbox.path("hand_over"))
    staging = CatalogTarget(
        sandbox.create_database("staging"),
        "device_changes",
        "append",
        partition_by="load_date",
    )
    history = CatalogSource(sandbox.create_database("history"), "device_history")
    CatalogTarget(history.database, history.table, partition_by="load_date").write(
        changes_df.limit(0)
    )
    parameters = {
        "STAGING_DB": staging.database,
        "HISTORY_DB": history.database,
        "HAND_OVER_FOLDER": export_source.folder,
    }
    job = packaged_job(__package__, "incremental_load.json", parameters)
    in_latest_load = is_latest_load(changes_df)

    staging.write(changes_df.filter(~in_latest_load))
    run_job(spark, job, FIRST_RUN)
    staging.write(changes_df.filter(in_latest_load))
    run_job(spark, job, SECOND_RUN)
    run_job(spark, job, THIRD_RUN)
    return union_with_labels(
        "stored_in",
        {"history": history.read(spark), "folder": export_source.read(spark)},
    )


def maintain_contract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each contract's account and plan from the snapshot and daily extracts."""
    landing = LandingZone(spark, data_dir)
    dimension = landing.empty_mutable_table(
        "contract_dimension", StructType.fromDDL(CONTRACT_DIMENSION_COLUMNS)
    )

    def load_contracts(contract_files: str, load_date: date) -> None:
        parameters = {
            "CONTRACT_FILES": contract_files,
            "DIMENSION_FOLDER": dimension.folder,
            "LOAD_DATE": load_date,
        }
        run_job(spark, packaged_job(__package__, "contract_dimension.json", parameters))

    load_contracts(
        snapshot_source(data_dir, "service_contracts").folder, CONTRACT_SNAPSHOT_DATE
    )
    landing.restore_extracts(pattern=CONTRACT_FILES)
    schema = read_schema(spark, landing.restore_schema("contracts.json"))
    for load_date in list_pending_load_dates(spark, landing.data_folder):
        lines_df = read_lines(
            spark,
            landing.data_folder,
            header=True,
            dates=str(load_date),
            pattern=CONTRACT_FILES,
        )
        staging = FileTarget(landing.path("contracts", str(load_date)))
        staging.write(_deduplicate_contracts(validate_records(lines_df, schema)))
        load_contracts(staging.folder, load_date)
    return dimension.read(spark)


def _deduplicate_contracts(validated_df: DataFrame) -> DataFrame:
    records_df = validated_df.select(
        "record.*", struct("file_name", "line_no").alias("place")
    )
    return best_per_key(records_df, "co_id", "place").drop("place")
