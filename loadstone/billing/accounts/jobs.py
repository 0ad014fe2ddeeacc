"""Jobs that resolve the account hierarchy and group contracts by shared SIM cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from loadstone.billing.model import SIM_SERIAL_DIGITS
from loadstone.billing.sandbox import snapshot
from loadstone.functions.text import extract_ascii_digits
from loadstone.operators.hierarchy import find_roots, subtree_totals
from loadstone.operators.linking import linked_groups


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root account and depth. Both are null if the parent chain contains a cycle."""
    return find_roots(
        snapshot(spark, data_dir, "billing_accounts"), "customer_id", "parent_id"
    )


def roll_up_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the account counts, contract counts and credit limits of each account and its descendants."""
    contract_counts = (
        snapshot(spark, data_dir, "service_contracts").groupBy("customer_id").count()
    )
    measures = {
        "n_accounts": lit(1).cast("bigint"),
        "n_contracts": coalesce("count", lit(0)),
        "total_credit": coalesce("credit_limit", lit(0)),
    }
    accounts = snapshot(spark, data_dir, "billing_accounts").join(
        contract_counts, "customer_id", "left"
    )
    totals = subtree_totals(
        accounts.withColumns(measures), "customer_id", "parent_id", list(measures)
    )
    return totals.withColumn("total_credit", col("total_credit").cast("decimal(22, 2)"))


def link_contracts_by_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same group ID to contracts linked by shared SIM cards, directly or transitively."""
    mirror, changes = (
        snapshot(spark, data_dir, table).select("co_id", "cd_sm_num")
        for table in ("device_mirror", "device_changes")
    )
    digits = extract_ascii_digits(col("cd_sm_num"))
    serials = mirror.union(changes).withColumn(
        "serial", when(length(digits) == SIM_SERIAL_DIGITS, digits)
    )
    return linked_groups(serials, "co_id", "serial")
