"""Slowly changing dimensions (SCD Type 2), with a surrogate key for each version of a member."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from loadstone.functions.columns import (
    Names,
    all_of,
    column,
    to_name_list,
    all_not_null,
    exclude_columns,
    quote,
)
from loadstone.operators.sequence import continue_sequence


def dimension_changes(
    members: DataFrame,
    dimension: DataFrame,
    key_column: str,
    natural_key: Names,
    load_date: date | str,
) -> DataFrame:
    """Return the new and expired versions for a load, to be merged on ``key_column``.

    ``members`` must have one row per natural key; rows with a null in the key are ignored. A member gets
    a new version if it has no current version or if any dimension attribute has changed (compared
    null-safely). New versions are assigned the next surrogate keys in natural key order. They are valid
    from ``load_date``, which also becomes the ``valid_to`` of the versions they replace.
    """
    natural_key = to_name_list(natural_key)
    start_date = lit(load_date).cast("date")
    tracked_columns = exclude_columns(
        dimension.columns, [key_column, *natural_key, "valid_from", "valid_to"]
    )
    natural_key_columns = list(map(quote, natural_key))
    previous = col("_replaced")
    current = dimension.filter("valid_to IS NULL").select(
        *natural_key_columns, struct("*").alias("_replaced")
    )
    changed = (
        members.filter(all_not_null(natural_key))
        .select(*natural_key_columns, *map(quote, tracked_columns))
        .join(current, natural_key, "left")
        .filter(
            previous.isNull()
            | ~all_of(
                column(name).eqNullSafe(previous[name]) for name in tracked_columns
            )
        )
    )
    with_keys = continue_sequence(changed, dimension, key_column, natural_key)
    inserted = with_keys.drop("_replaced").withColumns(
        {"valid_from": start_date, "valid_to": lit(None).cast("date")}
    )
    expired = (
        with_keys.filter(previous.isNotNull())
        .select("_replaced.*")
        .withColumn("valid_to", start_date)
    )
    return expired.unionByName(inserted)
