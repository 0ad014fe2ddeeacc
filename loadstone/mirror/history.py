"""History tables (SCD Type 2) that track the validity periods of each key's values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadstone.functions.columns import Names
from loadstone.operators.matching import KeyMatch
from loadstone.operators.timelines import value_periods
from loadstone.storage.mutable_table import MutableTable
from loadstone.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class History:
    """A persisted result of ``value_periods`` that can be updated incrementally with each load."""

    table: MutableTable
    keys: Names
    change_time: str
    value: str

    def build(self, changes: DataFrame) -> None:
        self.table.overwrite(
            value_periods(changes, self.keys, self.change_time, self.value)
        )

    def update(self, new_changes: DataFrame, all_changes: DataFrame) -> None:
        """Recompute the periods for the keys in ``new_changes``. The result matches a full rebuild.

        ``all_changes`` is required because a late-arriving change can split a period, and the start
        of the remainder can only be derived from the changes that were merged into that period.
        """
        with scratch_scope(all_changes.sparkSession):
            periods = value_periods(
                all_changes,
                self.keys,
                self.change_time,
                self.value,
                for_keys_in=new_changes,
            )
            self.table.replace(materialize(periods), KeyMatch(self.keys))
