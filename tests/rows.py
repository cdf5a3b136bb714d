"""Helpers for building small input tables of synthetic test data."""

import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.sources.schemas import SCHEMAS


def at(seconds: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(seconds=seconds)


def _to_arrow(
    table_or_ddl: str, rows: Iterable[dict | tuple]
) -> tuple[pa.Table, StructType]:
    schema = StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema)), schema


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame using a known table's schema or a DDL string. Columns missing from a dict row are null."""
    return spark.createDataFrame(*_to_arrow(table_or_ddl, rows))


def write_input_file(data_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Write `rows` to a new Parquet file in the table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows)[0], table_dir / f"{uuid.uuid4().hex}.parquet")


def make_structures_df(spark: SparkSession, smiles: Sequence[str | None]) -> DataFrame:
    return make_df(spark, "record_id bigint, smiles string", enumerate(smiles))


def make_bit_vector(ones: Iterable[int]) -> list[float]:
    ones = set(ones)
    return [float(i in ones) for i in range(1024)]


def bitstring(ones: Iterable[int]) -> str:
    return "".join(str(int(bit)) for bit in make_bit_vector(ones))


def make_compound(zinc_id: str, ones: Iterable[int] | None, **values) -> dict:
    return {
        "zinc_id": zinc_id,
        "ecfp": None if ones is None else make_bit_vector(ones),
        **values,
    }


def make_change(
    change_id: int, version: int, change_type: str, zinc_id: str, ones=None, **values
) -> dict:
    cdc_metadata = {
        "change_id": change_id,
        "commit_version": version,
        "committed_at": at(version),
        "change_type": change_type,
    }
    return {**cdc_metadata, **make_compound(zinc_id, ones, **values)}


def make_shuffled_batches(
    rows: list[dict], n_batches: int, seed: int = 0
) -> list[list[dict]]:
    """Duplicate 10% of the rows, then shuffle all rows and split them into `n_batches` batches."""
    rng = random.Random(seed)
    shuffled_rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(shuffled_rows)
    return [shuffled_rows[i::n_batches] for i in range(n_batches)]
