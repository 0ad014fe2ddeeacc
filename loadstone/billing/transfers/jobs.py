"""Copy, export and read jobs that must preserve all values."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, date_format, lit

from loadstone.billing.model import DEVICE_KEY, FIRST_RUN, RUN_ID_COLUMN, SECOND_RUN
from loadstone.billing.sandbox import Sandbox, snapshot_source
from loadstone.billing.transfers.fixed_width import (
    Field,
    FixedWidthSource,
    FixedWidthTarget,
)
from loadstone.errors import TargetExistsError
from loadstone.operators.loads import is_latest_load
from loadstone.operators.transforms import union_with_labels
from loadstone.plans import Input, Job, Output, SqlStep, compute_tables, run_job
from loadstone.session import run_concurrently
from loadstone.sources import (
    CatalogSource,
    FileSource,
    FrameSource,
    MutableSource,
    Source,
)
from loadstone.storage.filesystem import FileSystem, join
from loadstone.targets import (
    LOSSLESS_CSV,
    CatalogTarget,
    FileTarget,
    MutableTarget,
    Target,
)

# Each width fits the longest string representation of its data type.
DELETE_NOTICE_LAYOUT = [
    Field("co_id", "bigint", 20),
    Field("cd_seqno", "bigint", 20),
    Field("deleted_at", "timestamp_ntz", 29),
    Field("load_date", "date", 14),
]


def copy_between_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy three tables between storage backends in one job with no steps, and return metrics for each copy."""
    sandbox = Sandbox(spark, data_dir)
    accounts = CatalogSource(sandbox.create_database("copies"), "billing_accounts")
    contracts = MutableSource(sandbox.table_folder, "service_contracts")
    changes = FileSource(sandbox.path("exported_changes"))
    job = Job(
        "copy_between_stores",
        inputs=[
            Input("accounts", snapshot_source(data_dir, "billing_accounts")),
            Input("contracts", sandbox.catalog_copy("service_contracts")),
            Input("changes", sandbox.mutable_copy("device_changes")),
        ],
        outputs=[
            Output(
                "accounts",
                CatalogTarget(accounts.database, accounts.table, "overwrite"),
            ),
            Output(
                "contracts",
                MutableTarget(contracts.folder, contracts.table, "overwrite"),
                RUN_ID_COLUMN,
            ),
            Output(
                "changes", FileTarget(changes.folder, mode="overwrite"), RUN_ID_COLUMN
            ),
        ],
    )
    run_id = run_job(spark, job, FIRST_RUN)
    copies = {
        "billing_accounts": accounts,
        "service_contracts": contracts,
        "device_changes": changes,
    }
    metrics = {
        name: _compute_copy_metrics(source.read(spark), run_id)
        for name, source in copies.items()
    }
    return union_with_labels("table_name", metrics)


def exchange_fixed_width_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delete notices as fixed-width files in one job, and read them back in another."""
    sandbox = Sandbox(spark, data_dir)
    path = sandbox.path("notices")
    _export(
        sandbox.snapshot("device_deletes"), FixedWidthTarget(path, DELETE_NOTICE_LAYOUT)
    )
    return _import(spark, FixedWidthSource(path, DELETE_NOTICE_LAYOUT))


def read_month_of_changes(
    spark: SparkSession, data_dir: str, pattern: str = "changes_202202*"
) -> DataFrame:
    """Archive each load as ``changes_<yyyyMMdd>`` in one directory, and read back those that match ``pattern``."""
    sandbox = Sandbox(spark, data_dir)
    fs = FileSystem(spark)
    partitioned_dir = sandbox.path("by_day")
    archive_dir = sandbox.path("archive")
    changes_df = sandbox.snapshot("device_changes").withColumn(
        "day", date_format("load_date", "yyyyMMdd")
    )
    _export(changes_df, FileTarget(partitioned_dir, partition_by=["day"]))
    for path in fs.glob(partitioned_dir, "day=*"):
        fs.move(path, join(archive_dir, "changes_" + path.rpartition("=")[2]))
    return _import(spark, FileSource(archive_dir, pattern))


def read_accounts_from_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ORC files with a schema file that reorders columns, omits some and adds one missing from the data."""
    sandbox = Sandbox(spark, data_dir)
    accounts_df = sandbox.snapshot("billing_accounts")
    path = sandbox.path("accounts")
    _export(accounts_df, FileTarget(path, "orc"))
    projected_df = accounts_df.selectExpr(
        "address",
        "credit_limit",
        "customer_id",
        "opened_date",
        "account_name",
        "CAST(NULL AS STRING) AS tax_code",
    )
    source = FileSource(
        path,
        format="orc",
        schema_file=sandbox.new_file("accounts.json", projected_df.schema.json()),
    )
    return _import(spark, source).select(
        "customer_id",
        "account_name",
        "credit_limit",
        "opened_date",
        "address.city",
        "address.postcode",
        "tax_code",
    )


def read_catalog_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes read by source query and by table name. The table name takes precedence if both are set."""
    sandbox = Sandbox(spark, data_dir)
    database = sandbox.create_database("staging")
    _export(
        sandbox.snapshot("device_changes"), CatalogTarget(database, "device_changes")
    )
    by_query = CatalogSource(
        database,
        "",
        f"SELECT * FROM {database}.device_changes WHERE cd_deactiv_date IS NOT NULL",
    )
    summary_sql = """
        SELECT source_name, co_id, count(*) AS n_rows, max(upd_timestamp) AS last_change
        FROM (SELECT 'by_query' AS source_name, * FROM by_query UNION ALL SELECT 'by_table', * FROM by_table)
        GROUP BY source_name, co_id
    """
    inputs = [
        Input("by_query", by_query),
        Input("by_table", replace(by_query, table="device_changes")),
    ]
    return compute_tables(
        spark, Job("read_catalog", inputs, [SqlStep("summary", summary_sql)])
    )["summary"]


def export_accounts_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts as headerless CSV, and read the files back as a downstream consumer would."""
    sandbox = Sandbox(spark, data_dir)
    accounts_df = sandbox.snapshot("billing_accounts").drop("address")
    path = sandbox.path("accounts")
    _export(
        accounts_df,
        FileTarget(path, "csv", "overwrite", options=LOSSLESS_CSV),
        RUN_ID_COLUMN,
    )
    schema_file = sandbox.new_file(
        "accounts.json",
        accounts_df.schema.toNullable().add(RUN_ID_COLUMN, "string").json(),
    )
    return _import(
        spark,
        FileSource(path, format="csv", schema_file=schema_file, options=LOSSLESS_CSV),
    )


def export_contracts_in_each_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the contracts, including array and decimal columns, through Parquet, ORC and JSON."""
    sandbox = Sandbox(spark, data_dir)
    contracts_df = sandbox.snapshot("service_contracts")
    schema_file = sandbox.new_file("contracts.json", contracts_df.schema.json())
    exports = {
        fmt: FileSource(sandbox.path(fmt), None, fmt, schema_file)
        for fmt in ("parquet", "orc", "json")
    }
    outputs = [
        Output("contracts", FileTarget(export.folder, export.format))
        for export in exports.values()
    ]
    run_job(
        spark,
        Job(
            "export_contracts",
            [Input("contracts", FrameSource(contracts_df))],
            outputs=outputs,
        ),
    )
    return union_with_labels(
        "file_format", {fmt: export.read(spark) for fmt, export in exports.items()}
    )


def catalog_notices_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog table partitioned by load date in two runs, tagging each row with its run ID."""
    sandbox = Sandbox(spark, data_dir)
    df = sandbox.snapshot("device_deletes")
    source = CatalogSource(sandbox.create_database("staging"), "notices")
    in_latest_load = is_latest_load(df)
    for run_id, mode, predicate in (
        (FIRST_RUN, "overwrite", ~in_latest_load),
        (SECOND_RUN, "append", in_latest_load),
    ):
        target = CatalogTarget(
            source.database, source.table, mode, partition_by=["load_date"]
        )
        _export(df.filter(predicate), target, RUN_ID_COLUMN, run_id)
    return _import(spark, source)


def read_mirror_around_a_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mirror rows per status before and after applying the delete feed."""
    sandbox = Sandbox(spark, data_dir)
    mirror = sandbox.mutable_copy("device_mirror")
    before_df = _import(spark, mirror)
    _export(
        sandbox.snapshot("device_deletes"),
        MutableTarget(mirror.folder, mirror.table, "delete", keys=DEVICE_KEY),
    )
    combined_df = union_with_labels(
        "read_at", {"before": before_df, "after": _import(spark, mirror)}
    )
    return combined_df.groupBy("read_at", "cd_status").agg(count("*").alias("n_rows"))


def compare_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the later loads in each save mode to targets seeded with the first load, and report the results."""
    sandbox = Sandbox(spark, data_dir)
    database = sandbox.create_database("targets")
    changes_df = sandbox.snapshot("device_changes")
    in_first_load = col("load_date") == changes_df.agg(F.min("load_date")).first()[0]

    def run_case(target_kind: str, mode: str) -> DataFrame:
        if target_kind == "folder":
            target = FileTarget(sandbox.path(mode))
            source = FileSource(sandbox.path(mode))
        else:
            target = CatalogTarget(database, mode)
            source = CatalogSource(database, mode)
        _export(changes_df.filter(in_first_load), target)
        try:
            _export(
                changes_df.filter(~in_first_load),
                replace(target, mode=None if mode == "unset" else mode),
            )
            failed = False
        except TargetExistsError:
            failed = True
        return source.read(spark).agg(
            lit(target_kind).alias("target_kind"),
            lit(mode).alias("save_mode"),
            lit(failed).alias("failed"),
            count("*").alias("n_rows"),
            count_distinct("load_date").alias("n_loads"),
        )

    # The targets are independent, so the writes can run concurrently.
    cases = list(
        product(
            ("folder", "catalog"), ("append", "overwrite", "ignore", "error", "unset")
        )
    )
    return reduce(
        DataFrame.union, run_concurrently(spark, run_case, cases, at_once=len(cases))
    )


def _export(
    df: DataFrame,
    target: Target,
    run_id_column: str | None = None,
    run_id: str = FIRST_RUN,
) -> None:
    job = Job(
        "export",
        [Input("rows", FrameSource(df))],
        outputs=[Output("rows", target, run_id_column)],
    )
    run_job(df.sparkSession, job, run_id)


def _import(spark: SparkSession, source: Source) -> DataFrame:
    return compute_tables(spark, Job("import", [Input("rows", source)]))["rows"]


def _compute_copy_metrics(df: DataFrame, run_id: str) -> DataFrame:
    matches_run_id = (
        col(RUN_ID_COLUMN) == run_id if RUN_ID_COLUMN in df.columns else lit(False)
    )
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct(df.columns[0]).alias("n_ids"),
        count_if(matches_run_id).alias("n_stamped"),
    )
