"""Identifiers of compounds, memory namespaces and responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

MEMORY_PREFIX = "user_memories"

# Prefix of the temporary id that a response has until the server assigns the real one.
PLACEHOLDER_PREFIX = "resp_placeholder_"


def compound_id(number: Column) -> Column:
    """Format a compound id as `ZINC` followed by the number, zero-padded to at least 12 digits."""
    digits = number.cast("string")
    return F.concat(
        F.lit("ZINC"), F.lpad(digits, F.greatest(F.length(digits), F.lit(12)), "0")
    )


def memory_namespace_sql(user_id: str) -> str:
    return f"replace({user_id}, '.', '-')"


def memory_namespace(user_id: str) -> Column:
    """Return a user's memory namespace. Namespaces cannot contain dots, so `a.b` and `a-b` map to the same one."""
    return F.expr(memory_namespace_sql(user_id))


def replace_placeholders(value: Column, data_type: DataType, real_id: Column) -> Column:
    """Recursively replace every placeholder id in a typed value with `real_id`. Map keys are left unchanged."""

    def replace_nested(child: Column, child_type: DataType) -> Column:
        return replace_placeholders(child, child_type, real_id)

    if isinstance(data_type, StringType):
        return F.coalesce(F.when(value.startswith(PLACEHOLDER_PREFIX), real_id), value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: replace_nested(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, map_value: replace_nested(map_value, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = (
            replace_nested(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
