"""Change detection and reconciliation between two versions of a table, each with one row per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from loadstone.functions.columns import Names, all_of, column, to_name_list, quote

INSERTED, UPDATED, UNCHANGED = "I", "U", "N"


def change_flags(
    new: DataFrame, old: DataFrame, keys: Names, flags: Mapping[str, Names]
) -> DataFrame:
    """Return each key in ``new`` with its change flags. ``flags`` maps each flag to the columns it tracks.

    A flag is 'I' if the key is missing from ``old``, 'U' if a tracked column differs and 'N' otherwise.
    """
    tracked_columns = {flag: to_name_list(names) for flag, names in flags.items()}
    compared = list(
        dict.fromkeys(name for names in tracked_columns.values() for name in names)
    )
    flag_exprs = [
        when(col("_right").isNull(), INSERTED)
        .when(all_of(map(_values_equal, names)), UNCHANGED)
        .otherwise(UPDATED)
        .alias(flag)
        for flag, names in tracked_columns.items()
    ]
    return _join_for_comparison(new, old, to_name_list(keys), compared, "left").select(
        *map(quote, to_name_list(keys)), *flag_exprs
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Names,
    compared: Names,
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the keys on which the tables differ, with a ``verdict`` and the ``differing_columns``.

    The verdict is 'differs', or 'only_<side>' for a key on just one side. Value comparisons are null-safe.
    """
    keys, compared = to_name_list(keys), to_name_list(compared)
    in_both = col("_left").isNotNull() & col("_right").isNotNull()
    verdict = (
        when(in_both, "differs")
        .when(col("_right").isNull(), f"only_{sides[0]}")
        .otherwise(f"only_{sides[1]}")
    )
    diff_columns = concat_ws(
        ",", *(when(~_values_equal(name), name) for name in compared)
    )
    return (
        _join_for_comparison(left, right, keys, compared, "full")
        .filter(~in_both | ~all_of(map(_values_equal, compared)))
        .select(
            *map(quote, keys),
            verdict.alias("verdict"),
            when(in_both, diff_columns).alias("differing_columns"),
        )
    )


def _join_for_comparison(
    left: DataFrame, right: DataFrame, keys: list[str], compared: list[str], how: str
) -> DataFrame:
    values = struct(*map(column, compared))
    return left.select(*map(quote, keys), values.alias("_left")).join(
        right.select(*map(quote, keys), values.alias("_right")), keys, how
    )


def _values_equal(name: str) -> Column:
    return col("_left")[name].eqNullSafe(col("_right")[name])
