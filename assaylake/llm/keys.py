"""Deterministic row keys for tables with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["key_id", "key_tag"]


def row_key(id_column: str, *content_columns: str | Column) -> list[Column]:
    """Build the non-null `KEY_COLUMNS`: the id, and a hash of `content_columns` to distinguish rows sharing an id.

    The key depends only on the row's values, so it is stable across task retries.
    """
    null_flags = (F.isnull(column) for column in (id_column, *content_columns))
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("key_id"),
        F.hash(*null_flags, *content_columns).alias("key_tag"),
    ]


def wrap_with_row_key(
    df: DataFrame, id_column: str, *content_columns: str | Column
) -> DataFrame:
    """Return `KEY_COLUMNS` plus the input row, nested in a `row` struct to avoid collisions with operator columns."""
    return df.select(*row_key(id_column, *content_columns), F.struct("*").alias("row"))
