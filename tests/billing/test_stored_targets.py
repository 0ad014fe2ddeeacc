"""Tests for secondary job outputs and for results whose exact rows are unspecified."""

from loadstone.billing.extracts.expected import ORDER_RECORDS
from loadstone.billing.extracts.jobs import stage_order_tables
from loadstone.billing.merges.jobs import compact_appended_loads
from loadstone.billing.model import FIRST_RUN
from loadstone.billing.warehouse.expected import ACCOUNT_SUMMARY
from loadstone.billing.warehouse.jobs import build_account_summary_targets
from tests.support import assert_matches_sql, nulls_lowest, run_sql


def test_every_order_line_is_staged_or_rejected(spark, awkward_dir):
    staged_tables = stage_order_tables(spark, str(awkward_dir))
    columns = "order_id, co_id, order_type, placed_at, dealer_code, channel"
    orders_sql = f"SELECT {columns}, memo, '{FIRST_RUN}' AS file_id FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL"
    assert_matches_sql(
        staged_tables["orders"].select(*columns.split(", "), "params.memo", "file_id"),
        orders_sql,
        awkward_dir,
    )

    rejected = staged_tables["rejected"].select("line_text").collect()
    assert (
        len(rejected)
        == len(
            run_sql(
                f"SELECT * FROM ({ORDER_RECORDS}) WHERE order_id IS NULL", awkward_dir
            )[1]
        )
        > 0
    )
    assert set(rejected) < set(
        run_sql("SELECT line_text FROM order_feed_lines", awkward_dir)[1]
    )


def test_exported_account_summary_matches_reference_sql(spark, awkward_dir):
    assert_matches_sql(
        build_account_summary_targets(spark, str(awkward_dir))[1],
        ACCOUNT_SUMMARY,
        awkward_dir,
    )


def test_compaction_preserves_rows_and_sorts_by_key(spark, awkward_dir):
    compacted = compact_appended_loads(
        spark, str(awkward_dir), small_file_rows=10, rows_per_file=20
    )
    assert_matches_sql(
        compacted.drop("file_no"), "SELECT * FROM device_changes", awkward_dir
    )
    rows = sorted(
        (row.file_no, nulls_lowest(row.co_id, row.cd_seqno))
        for row in compacted.collect()
    )
    file_numbers, keys = map(list, zip(*rows))
    assert keys == sorted(keys)
    assert set(file_numbers) == set(range(1, file_numbers[-1] + 1)) and file_numbers[
        -1
    ] <= -(-len(rows) // 20)
    assert max(map(file_numbers.count, file_numbers)) <= 40
