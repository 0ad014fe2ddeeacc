"""Jobs that build warehouse tables from the staged and mirrored data."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from loadstone.billing.model import (
    DEVICE_KEY,
    FIRST_RUN,
    RUN_ID_COLUMN,
    SECOND_RUN,
    SOURCE_COLUMNS,
)
from loadstone.billing.sandbox import Sandbox, snapshot_source
from loadstone.operators.transforms import (
    derive_column,
    drop_duplicates,
    empty_to_null,
    select_columns,
    union_with_labels,
    drop_nulls,
    trim_spaces,
    upper_case,
)
from loadstone.plans import (
    Input,
    Job,
    Output,
    PythonStep,
    SqlStep,
    chains,
    run_job,
    run_job_file,
)
from loadstone.plans.job import Tables
from loadstone.sources import CatalogSource, FileSource, MutableSource
from loadstone.targets import CatalogTarget, FileTarget, MutableTarget

_FREE_TEXT_COLUMNS = ("cd_sm_num", "cd_status", "cd_userlastmod")
_OBSERVATION_COLUMNS = (*DEVICE_KEY, "seen_at")

CLEANSING_CHAIN = [
    select_columns(*SOURCE_COLUMNS),
    trim_spaces(*_FREE_TEXT_COLUMNS),
    empty_to_null(*_FREE_TEXT_COLUMNS),
    upper_case("cd_status", "cd_userlastmod"),
    drop_nulls(*DEVICE_KEY),
    drop_duplicates(),
]

OBSERVATION_CHAINS = {
    "device_changes": [
        derive_column("seen_at", "upd_timestamp"),
        select_columns(*_OBSERVATION_COLUMNS),
        drop_nulls(*_OBSERVATION_COLUMNS),
        drop_duplicates(),
    ],
    "device_mirror": [
        derive_column(
            "seen_at", "coalesce(upd_timestamp, CAST(cd_activ_date AS TIMESTAMP_NTZ))"
        ),
        select_columns(*_OBSERVATION_COLUMNS),
    ],
    "device_deletes": [
        derive_column(
            "seen_at", "coalesce(deleted_at, CAST(load_date AS TIMESTAMP_NTZ))"
        ),
        select_columns(*_OBSERVATION_COLUMNS),
    ],
}

# Pre-aggregate change counts by contract and status, then join the contract attributes.
_ENRICHED_CHANGES = """
    SELECT co_id, cd_status, plan_code, sales_channel, n_changes
    FROM (SELECT co_id, cd_status, count(*) AS n_changes FROM changes GROUP BY ALL)
    LEFT JOIN contracts USING (co_id)
"""

_CHANNEL_ACTIVITY = """
    SELECT sales_channel, count(*) AS n_contracts, count_if(n_changes > 0) AS n_changed_contracts,
           sum(n_changes) AS n_changes, sum(n_deletes) AS n_deletes
    FROM contract_activity GROUP BY sales_channel
"""


def issue_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to accounts that have none, and return the key table."""
    sandbox = Sandbox(spark, data_dir)
    keys = sandbox.mutable_copy("account_keys")
    accounts = sandbox.catalog_copy("billing_accounts")
    params = [f"KEY_FOLDER={keys.folder}", f"STAGING_DB={accounts.database}"]
    _run_packaged_job(spark, "issue_account_keys.json", SECOND_RUN, *params)
    return keys.read(spark)


def summarise_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account summary from files, a catalog table and the mirror, using only a job file."""
    return build_account_summary_targets(spark, data_dir)[0]


def build_account_summary_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the account summary, and return DataFrames for its catalog table and its file export."""
    sandbox = Sandbox(spark, data_dir)
    summary = CatalogSource(sandbox.create_database("reports"), "account_summary")
    _run_packaged_job(
        spark,
        "account_summary.json",
        FIRST_RUN,
        f"ACCOUNT_FILES={snapshot_source(data_dir, 'billing_accounts').folder}",
        f"STAGING_DB={sandbox.catalog_copy('service_contracts').database}",
        f"MIRROR_FOLDER={sandbox.mutable_copy('device_mirror').folder}",
        f"REPORT_DB={summary.database}",
        f"EXPORT_FOLDER={sandbox.path('account_summary')}",
    )
    return summary.read(spark), FileSource(sandbox.path("account_summary")).read(spark)


def status_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same job file against two target databases. Parameter values are passed verbatim."""
    sandbox = Sandbox(spark, data_dir)
    input_param = f"CHANGE_FILES={snapshot_source(data_dir, 'device_changes').folder}"

    def run_report(db_prefix: str, *params: str) -> DataFrame:
        database = sandbox.create_database(db_prefix)
        _run_packaged_job(
            spark,
            "status_activity.json",
            FIRST_RUN,
            input_param,
            f"DB={database}",
            *params,
        )
        return CatalogSource(database, "status_activity").read(spark)

    suspensions_df = run_report(
        "suspensions", "STATUS=S", "SINCE=2022-02-25", "LABEL=it's a=b"
    )
    return suspensions_df.union(
        run_report("activations", "STATUS=A", "SINCE=2020-01-01", "LABEL=$.path #x#")
    )


def build_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue per nation through a sequence of SQL steps."""
    mart = CatalogSource(
        Sandbox(spark, data_dir).create_database("reports"), "revenue_mart"
    )
    _run_packaged_job(
        spark,
        "revenue_mart.json",
        FIRST_RUN,
        f"SALES_FOLDER={data_dir}",
        f"REPORT_DB={mart.database}",
    )
    return mart.read(spark)


def load_device_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device fact table from the mirror, replacing natural keys with surrogate keys."""
    sandbox = Sandbox(spark, data_dir)
    _run_packaged_job(
        spark,
        "device_facts.json",
        SECOND_RUN,
        f"MIRROR_FOLDER={sandbox.mutable_copy('device_mirror').folder}",
        f"KEY_FOLDER={sandbox.mutable_copy('account_keys').folder}",
        f"STAGING_DB={sandbox.catalog_copy('service_contracts').database}",
        f"FACT_FOLDER={sandbox.table_folder}",
    )
    return sandbox.mutable_table("device_facts").read()


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and delete notices per sales channel, using both Python and SQL steps."""
    report = CatalogSource(
        Sandbox(spark, data_dir).create_database("reports"), "channel_activity"
    )
    tables = ("service_contracts", "device_changes", "device_deletes")
    job = Job(
        "channel_activity",
        inputs=[Input(table, snapshot_source(data_dir, table)) for table in tables],
        steps=[
            PythonStep("change_counts", _count_changes),
            PythonStep("delete_counts", _count_deletes),
            PythonStep("contract_activity", _join_counts),
            SqlStep("channel_activity", _CHANNEL_ACTIVITY),
        ],
        outputs=[
            Output(
                "channel_activity",
                CatalogTarget(report.database, report.table, "overwrite"),
                RUN_ID_COLUMN,
            )
        ],
    )
    run_job(spark, job, FIRST_RUN)
    return report.read(spark)


def cleanse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and deduplicate the change records, write them to files and read back the result."""
    cleansed = FileSource(Sandbox(spark, data_dir).path("cleansed_changes"))
    extracted_dfs = chains.extract(spark, [snapshot_source(data_dir, "device_changes")])
    chains.load(
        chains.transform(extracted_dfs, [CLEANSING_CHAIN]),
        [FileTarget(cleansed.folder)],
    )
    return cleansed.read(spark)


def device_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform three feeds to a common device observation schema, each with its own transform chain and target."""
    sandbox = Sandbox(spark, data_dir)
    extracted_dfs = chains.extract(
        spark, [snapshot_source(data_dir, table) for table in OBSERVATION_CHAINS]
    )
    transformed_dfs = chains.transform(extracted_dfs, list(OBSERVATION_CHAINS.values()))
    chains.load(
        transformed_dfs,
        [FileTarget(sandbox.path(table)) for table in OBSERVATION_CHAINS],
    )
    output_dfs = {
        table: FileSource(sandbox.path(table)).read(spark)
        for table in OBSERVATION_CHAINS
    }
    return union_with_labels("table_name", output_dfs)


def summarise_changes_three_ways(
    spark: SparkSession, data_dir: str, cache: str | None = "MEMORY_AND_DISK"
) -> DataFrame:
    """Join changes to contracts once, cache the result, and write three summaries to separate targets."""
    sandbox = Sandbox(spark, data_dir)
    by_plan = FileSource(sandbox.path("by_plan"))
    by_channel = CatalogSource(sandbox.create_database("reports"), "by_channel")
    by_status = MutableSource(sandbox.table_folder, "by_status")
    summaries = {
        "plan_code": by_plan,
        "sales_channel": by_channel,
        "cd_status": by_status,
    }
    job = Job(
        "change_summaries",
        inputs=[
            Input("changes", snapshot_source(data_dir, "device_changes")),
            Input("contracts", snapshot_source(data_dir, "service_contracts")),
        ],
        steps=[
            SqlStep("enriched", _ENRICHED_CHANGES, cache=cache),
            *map(_build_summary_step, summaries),
        ],
        outputs=[
            Output("by_plan_code", FileTarget(by_plan.folder, mode="overwrite")),
            Output(
                "by_sales_channel",
                CatalogTarget(by_channel.database, by_channel.table, "overwrite"),
            ),
            Output(
                "by_cd_status",
                MutableTarget(by_status.folder, by_status.table, "overwrite"),
            ),
        ],
    )
    run_job(spark, job)
    return union_with_labels(
        "summary_name", {name: source.read(spark) for name, source in summaries.items()}
    )


def _run_packaged_job(
    spark: SparkSession, job_file: str, run_id: str, *params: str
) -> None:
    run_job_file(spark, resources.files(__package__) / job_file, *params, run_id=run_id)


def _count_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    return tables["device_changes"].groupBy("co_id").agg(count("*").alias("n_changes"))


def _count_deletes(spark: SparkSession, tables: Tables) -> DataFrame:
    return tables["device_deletes"].groupBy("co_id").agg(count("*").alias("n_deletes"))


def _join_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    return (
        tables["service_contracts"]
        .join(tables["change_counts"], "co_id", "left")
        .join(tables["delete_counts"], "co_id", "left")
        .fillna(0, ["n_changes", "n_deletes"])
    )


def _build_summary_step(grouping: str) -> SqlStep:
    return SqlStep(
        f"by_{grouping}",
        f"""
        SELECT {grouping} AS group_value, sum(n_changes) AS n_changes, count(DISTINCT co_id) AS n_contracts
        FROM enriched GROUP BY {grouping}
        """,
    )
