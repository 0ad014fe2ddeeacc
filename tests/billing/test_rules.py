"""Tests for the Python billing rules on single Arrow batches and for the fixed-width format."""

from datetime import date

import pyarrow as pa
import pytest

from loadstone.billing.rules.device_rules import (
    SplitByYear,
    serial_verdict,
    service_spells,
)
from loadstone.billing.transfers.fixed_width import (
    Field,
    FixedWidthSource,
    FixedWidthTarget,
)
from loadstone.billing.transfers.jobs import DELETE_NOTICE_LAYOUT

PERIOD_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def test_serial_number_validation():
    # The serial numbers are synthetic.
    expected = {None: "missing", "": "bad_length", "0" * 20: "bad_length"}
    expected |= {"0" * 17 + "59": "valid", "0" * 17 + "95": "bad_check"}
    assert serial_verdict(pa.array(list(expected))).to_pylist() == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (
            [[(-5, 0), (-4, -3), (0, 2), (3, 4)], [], [(-9, -8)]],
            [(8, 2, 7), (0, 0, 0), (1, 1, 1)],
        ),
        ([[], []], [(0, 0, 0)] * 2),
    ],
)
def test_merges_adjacent_periods_only_within_group(groups, expected):
    assert [
        tuple(row.values())
        for row in service_spells(pa.array(groups, PERIOD_LIST_TYPE)).to_pylist()
    ] == expected


def test_splits_period_at_year_boundaries():
    periods = pa.record_batch(
        {
            "row_num": [7],
            "first_day": [date(2019, 12, 31)],
            "last_day": [date(2021, 1, 2)],
        }
    )
    (years,) = SplitByYear().eval(periods)
    assert (years["service_year"].to_pylist(), years["service_days"].to_pylist()) == (
        [2019, 2020, 2021],
        [1, 366, 2],
    )


def test_delete_notice_layout_round_trips_boundary_values(spark, tmp_path):
    notices = spark.sql("""
        VALUES (-9223372036854775808L, 9223372036854775807L,
                TIMESTAMP_NTZ '-290308-12-21 19:59:05.224192', DATE '+5881580-07-11'),
               (NULL, NULL, NULL, NULL) AS notices(co_id, cd_seqno, deleted_at, load_date)
    """)
    FixedWidthTarget(str(tmp_path / "out"), DELETE_NOTICE_LAYOUT).write(notices)
    restored = FixedWidthSource(str(tmp_path / "out"), DELETE_NOTICE_LAYOUT).read(spark)
    assert restored.count() == 2 and notices.exceptAll(restored).isEmpty()


def test_write_fails_when_value_exceeds_field_width(spark, tmp_path):
    with pytest.raises(Exception, match="wider"):
        FixedWidthTarget(str(tmp_path / "out"), [Field("id", "bigint", 1)]).write(
            spark.range(11)
        )
