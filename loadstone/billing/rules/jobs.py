"""Jobs that run custom Python logic: row-level and group-level UDFs, a UDTF and an ML model."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    arrow_udtf,
    col,
    collect_list,
    date_sub,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from loadstone.billing.model import BUSINESS_DAY, DEVICE_KEY
from loadstone.billing.rules import device_rules
from loadstone.billing.rules.churn import score_contracts
from loadstone.billing.sandbox import Sandbox, snapshot_source
from loadstone.functions.text import extract_ascii_digits
from loadstone.operators.skew import spread
from loadstone.plans import Input, Job, Output, PythonStep, compute_tables, run_job
from loadstone.plans.job import Tables
from loadstone.targets import MutableTarget


def validate_sim_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length and check digit of the SIM serial in each change record."""
    return _apply_step(
        spark, data_dir, "device_changes", PythonStep("serials", _validate_serials)
    )


def contract_service_spells(
    spark: SparkSession, data_dir: str, before: date = BUSINESS_DAY
) -> DataFrame:
    """Count the days and contiguous intervals (spells) in which each contract had any device in service."""
    step = PythonStep("spells", partial(_aggregate_spells, before=before))
    return _apply_step(spark, data_dir, "device_mirror", step)


def service_days_per_year(
    spark: SparkSession, data_dir: str, before: date = BUSINESS_DAY
) -> DataFrame:
    """Split each mirror row's service period by calendar year."""
    step = PythonStep("years", partial(_split_by_year, before=before))
    return _apply_step(spark, data_dir, "device_mirror", step)


def score_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a churn model in a Python step and write each contract's risk score to a table."""
    sandbox = Sandbox(spark, data_dir)
    step = PythonStep(
        "scores", lambda _, tables: score_contracts(spread(tables["service_contracts"]))
    )
    output = Output(
        step.name, MutableTarget(sandbox.table_folder, "churn_scores", "overwrite")
    )
    contracts_input = Input(
        "service_contracts", snapshot_source(data_dir, "service_contracts")
    )
    run_job(spark, Job("score_churn_risk", [contracts_input], [step], [output]))
    return sandbox.mutable_table("churn_scores").read()


def _apply_step(
    spark: SparkSession, data_dir: str, table: str, step: PythonStep
) -> DataFrame:
    job = Job(step.name, [Input(table, snapshot_source(data_dir, table))], [step])
    return compute_tables(spark, job)[step.name]


def _validate_serials(spark: SparkSession, tables: Tables) -> DataFrame:
    validate_serial_udf = arrow_udf(device_rules.serial_verdict, "string")
    return (
        tables["device_changes"]
        .select(
            *DEVICE_KEY,
            "cd_sm_num",
            extract_ascii_digits(col("cd_sm_num")).alias("sim_digits"),
        )
        .withColumn("verdict", validate_serial_udf("sim_digits"))
    )


def _aggregate_spells(spark: SparkSession, tables: Tables, before: date) -> DataFrame:
    spells_udf = arrow_udf(device_rules.service_spells, device_rules.SPELL_COLUMNS)
    period = when(col("start") < col("end"), struct("start", "end"))
    # Only the longest period per start date affects the result. Pre-aggregating leaves each contract at
    # most one period per calendar day, so collect_list stays small even for contracts with many devices.
    return (
        tables["device_mirror"]
        .groupBy("co_id", unix_date("cd_activ_date").alias("start"))
        .agg(F.max(unix_date(least("cd_deactiv_date", lit(before)))).alias("end"))
        .groupBy("co_id")
        .agg(spells_udf(sort_array(collect_list(period))).alias("spells"))
        .select("co_id", "spells.*")
    )


def _split_by_year(spark: SparkSession, tables: Tables, before: date) -> DataFrame:
    last_day = date_sub(least("cd_deactiv_date", lit(before)), 1)
    periods_df = (
        tables["device_mirror"]
        .select(
            "row_num",
            col("cd_activ_date").alias("first_day"),
            last_day.alias("last_day"),
        )
        .filter("first_day <= last_day")
        .distinct()
    )
    return arrow_udtf(
        device_rules.SplitByYear, returnType=device_rules.SERVICE_YEAR_COLUMNS
    )(periods_df.asTable())
