"""Vectorised device rules. Each processes a whole Arrow batch at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from loadstone.billing.model import SIM_SERIAL_DIGITS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPELL_COLUMNS = "covered_days BIGINT, n_spells BIGINT, longest_spell BIGINT"
SERVICE_YEAR_COLUMNS = (
    "row_num BIGINT, service_year INT, first_day DATE, last_day DATE, service_days INT"
)


def serial_verdict(digits: pa.Array) -> pa.Array:
    """Classify digit strings as 'missing', 'bad_length', 'bad_check' (failed Luhn checksum) or 'valid'."""
    has_valid_length = pc.fill_null(
        pc.equal(pc.binary_length(digits), SIM_SERIAL_DIGITS), False
    )
    serials = pc.if_else(has_valid_length, digits, "0" * SIM_SERIAL_DIGITS).to_numpy(
        zero_copy_only=False
    )
    values = serials.astype(f"S{SIM_SERIAL_DIGITS}").view(np.uint8).reshape(
        -1, SIM_SERIAL_DIGITS
    ) - ord("0")
    doubled = values[:, -2::-2] * 2
    checksum = values[:, -1::-2].sum(axis=1) + np.where(
        doubled > 9, doubled - 9, doubled
    ).sum(axis=1)
    failed_checks = pc.make_struct(
        digits.is_null(), pc.invert(has_valid_length), pa.array(checksum % 10 != 0)
    )
    return pc.case_when(failed_checks, "missing", "bad_length", "bad_check", "valid")


def service_spells(groups: pa.Array) -> pa.Array:
    """Merge each group's overlapping or adjacent periods; return days covered, interval count and maximum length.

    A group is a list of ``start`` and exclusive ``end`` day numbers, sorted by start.
    """
    periods = pc.list_flatten(groups)
    group_idx = pc.list_parent_indices(groups).to_numpy()
    # Offset each group into a disjoint range so a single running maximum works for all groups.
    start, end = (
        periods.field(name).to_numpy() + (group_idx << 33) for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(end)
    is_start = np.ones(len(periods), dtype=bool)
    is_start[1:] = start[1:] > running_max_end[:-1]
    lengths = running_max_end[np.roll(is_start, -1)] - start[is_start]
    interval_group_idx = group_idx[is_start]

    covered_days, count, max_length = np.zeros((3, len(groups)), dtype=np.int64)
    np.add.at(covered_days, interval_group_idx, lengths)
    np.add.at(count, interval_group_idx, 1)
    np.maximum.at(max_length, interval_group_idx, lengths)
    return pa.StructArray.from_arrays(
        [covered_days, count, max_length], ["covered_days", "n_spells", "longest_spell"]
    )


class SplitByYear:
    """Split each period (``row_num``, ``first_day``, inclusive ``last_day``) into one row per calendar year."""

    def eval(self, periods: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        start, end = (
            periods[name].to_numpy(zero_copy_only=False)
            for name in ("first_day", "last_day")
        )
        first_year = start.astype("datetime64[Y]")
        n_years = (end.astype("datetime64[Y]") - first_year).astype(np.int64) + 1
        period_idx = np.repeat(np.arange(len(periods)), n_years)
        year = first_year[period_idx] + (
            np.arange(len(period_idx)) - (np.cumsum(n_years) - n_years)[period_idx]
        )
        first_day = np.maximum(start[period_idx], year.astype("datetime64[D]"))
        last_day = np.minimum(end[period_idx], (year + 1).astype("datetime64[D]") - 1)
        yield pa.record_batch(
            {
                "row_num": periods["row_num"].take(period_idx),
                "service_year": pc.year(pa.array(first_day)).cast(pa.int32()),
                "first_day": first_day,
                "last_day": last_day,
                "service_days": (last_day - first_day + 1).astype(np.int32),
            }
        )
