"""Prepare staged change records for loading into a mirror table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadstone.errors import SchemaMismatchError
from loadstone.functions.columns import Names, to_name_list, exclude_columns, quote
from loadstone.operators.compare import INSERTED
from loadstone.operators.latest import (
    best_per_key,
    latest_per_key,
    filter_newer_records,
)
from loadstone.operators.sequence import continue_sequence


def mirror_batch(
    changes: DataFrame,
    mirror: DataFrame,
    keys: Names,
    change_time: str,
    sequence_column: str = "row_num",
    run_id_column: str = "file_id",
    flags: Names = (),
    keep_ties: bool = False,
    newer_only: bool = False,
) -> DataFrame:
    """Return the latest change per key, with all columns of ``mirror`` except the run ID.

    Sequence numbers continue from the mirror's maximum in key order, and every column in
    ``flags`` is set to 'I'. All other mirror columns must be present in ``changes``.

    ``keep_ties`` keeps all rows tied for a key's latest timestamp, which suits an initial load but makes
    upserting an existing key ambiguous. ``newer_only`` filters out changes that are not newer than
    the mirror's record, so late-arriving or replayed rows cannot overwrite it.
    """
    flags = to_name_list(flags)
    batch_columns = exclude_columns(mirror.columns, [run_id_column])
    record_columns = exclude_columns(batch_columns, [sequence_column, *flags])
    if missing_columns := exclude_columns(record_columns, changes.columns):
        raise SchemaMismatchError(
            f"the changes lack the mirror's column {', '.join(missing_columns)}"
        )

    records = changes.drop(*exclude_columns(changes.columns, record_columns))
    latest_records = (latest_per_key if keep_ties else best_per_key)(
        records, keys, change_time
    )
    if newer_only:
        latest_records = filter_newer_records(
            latest_records, mirror, keys, [change_time]
        )
    numbered_records = continue_sequence(latest_records, mirror, sequence_column, keys)
    return numbered_records.withColumns({flag: lit(INSERTED) for flag in flags}).select(
        *map(quote, batch_columns)
    )
