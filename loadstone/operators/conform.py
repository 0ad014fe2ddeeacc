"""Conform a DataFrame to the schema of an existing table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadstone.errors import SchemaMismatchError
from loadstone.functions.columns import exclude_columns


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name and cast them as SQL ``INSERT`` would, filling missing columns with null.

    Extra columns and columns with incompatible types raise ``SchemaMismatchError`` instead of being dropped.
    """
    if extra_columns := exclude_columns(df.columns, schema.names):
        raise SchemaMismatchError(f"the table has no column {', '.join(extra_columns)}")
    if missing_columns := exclude_columns(schema.names, df.columns):
        df = df.withColumns(
            {name: lit(None).cast(schema[name].dataType) for name in missing_columns}
        )
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaMismatchError(
            f"the rows do not fit the table: {error.getMessage()}"
        ) from error
