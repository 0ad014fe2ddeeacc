"""Source and target for fixed-width text files, provided as job runner extensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    raise_error,
    rpad,
    rtrim,
    substring,
    when,
)

from loadstone.functions.columns import column
from loadstone.plans import Extensions
from loadstone.sources import Source
from loadstone.storage.filesystem import escape_glob
from loadstone.targets import Target


class Field(NamedTuple):
    """A fixed-width field. Values are cast to string and right-padded with spaces. Blanks are read as null."""

    name: str
    data_type: str
    width: int


@dataclass(frozen=True)
class FixedWidthTarget(Target):
    folder: str
    layout: Sequence[Field]

    def write(self, df: DataFrame) -> None:
        line = concat(*(_pad_field(name, width) for name, _, width in self.layout))
        df.select(line).write.text(self.folder)


@dataclass(frozen=True)
class FixedWidthSource(Source):
    folder: str
    layout: Sequence[Field]

    def read(self, spark: SparkSession) -> DataFrame:
        start_positions = accumulate((width for _, _, width in self.layout), initial=1)
        columns = [
            nullif(rtrim(substring("value", start, width)), lit(""))
            .cast(data_type)
            .alias(name)
            for (name, data_type, width), start in zip(self.layout, start_positions)
        ]
        return spark.read.text(escape_glob(self.folder)).select(*columns)


FIXED_WIDTH = Extensions(
    sources={"fixed_width": FixedWidthSource}, targets={"fixed_width": FixedWidthTarget}
)


def _pad_field(name: str, width: int) -> Column:
    text = coalesce(column(name).cast("string"), lit(""))
    overflow_error = raise_error(
        f"a value of {name} is wider than its {width} characters"
    )
    return when(length(text) > width, overflow_error).otherwise(rpad(text, width, " "))
