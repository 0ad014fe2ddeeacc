"""Landing area layout: one folder per load date, containing that day's deliveries.

A delivery is either a single file or a folder of part files that are read in name order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, parse_url, replace, split, url_decode

from loadstone.storage.filesystem import FileSystem

DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def list_pending_load_dates(spark: SparkSession, data_folder: str) -> list[date]:
    """List the dates that have a landing folder, in ascending order."""
    return [
        date.fromisoformat(path.rpartition("/")[2])
        for path in FileSystem(spark).glob(data_folder, DATE_FOLDER_GLOB)
    ]


def get_delivery_columns(
    spark: SparkSession, data_folder: str, file_uri: Column
) -> dict[str, Column]:
    """Derive a delivery's ``load_date`` and ``file_name`` columns from a file URI."""
    depth = FileSystem(spark).qualify(data_folder).count("/") - 1
    segments = split(parse_url(file_uri, lit("PATH")), "/")
    # Escape "+" first: it is literal in a path, but url_decode uses form encoding and would turn it into a space.
    file_name = url_decode(replace(segments[depth + 1], lit("+"), lit("%2B")))
    return {"load_date": segments[depth].cast("date"), "file_name": file_name}
