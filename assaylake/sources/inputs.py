"""Batch and streaming file readers that enforce a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake.sources.files import StorageFolder
from assaylake.sources.schemas import SCHEMAS

# These options distinguish nulls from empty strings and allow quotes and line breaks in values.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": r"\N",
    "enforceSchema": "false",
}


class MissingColumnsError(ValueError):
    """Raised when input files are missing columns required by the declared schema."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` (a file or directory) with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def input_version_tag(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return an idempotency tag derived from the paths, sizes and modification times of the tables' files."""
    files = spark.read.load(
        [table_path(data_dir, table) for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return f"delivery-{files.selectExpr('hex(bit_xor(xxhash64(path, length, modificationTime)))').first()[0]}"


def read_with_schema_check(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files of any format with the schema of `table`, raising if a required column is missing.

    Spark would otherwise fill a missing column with nulls, making a broken export look like an empty one.
    """
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    options = CSV_OPTIONS if file_format == "csv" else {}
    file_columns = spark.read.load(path, file_format, **options).columns
    missing = [name for name in declared_schema.names if name not in file_columns]
    if missing:
        raise MissingColumnsError(
            f"{path} lacks required columns: {', '.join(missing)}"
        )
    # CSV columns are resolved by position, so the read schema must match the column order in the files.
    read_schema = StructType()
    for name in file_columns:
        read_schema.add(
            name,
            (
                declared_schema[name].dataType
                if name in declared_schema.names
                else "string"
            ),
        )
    return spark.read.load(path, file_format, read_schema, **options).select(
        *declared_schema.names
    )


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet from `path` (a directory or single file) with the schema of `table`."""
    if not StorageFolder(spark, path).is_folder():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_files(spark, table_path(data_dir, table), table, files_per_batch)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan that is too small to use every core. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism, *keys)
    return df
