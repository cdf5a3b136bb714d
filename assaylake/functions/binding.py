"""Named intermediate results for array expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bind_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, each evaluated at most once per row.

    The optimizer may inline a column's expression into a later filter, or into a lambda body, where it would be
    re-evaluated for every array element. The always-true guard prevents this by making it look non-deterministic.
    """
    guarded_exprs = {
        name: F.expr(f"if(spark_partition_id() >= 0, {sql}, NULL)")
        for name, sql in expressions.items()
    }
    return df.withColumns(guarded_exprs)
