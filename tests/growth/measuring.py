"""Helpers for measuring a job's shuffle size."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession


def run_and_measure_shuffle(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int]:
    """Run a job and return its rows and the total size in bytes of the shuffle files it left on disk."""
    existing_files = _shuffle_file_sizes(spark)
    result = job()
    sizes = _shuffle_file_sizes(spark)
    rows = result.collect()
    return rows, sum(
        size
        for path, size in (sizes | _shuffle_file_sizes(spark)).items()
        if path not in existing_files
    )


def _shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
