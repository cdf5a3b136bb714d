"""Named Parquet tables with atomic writes.

Parquet files are immutable, so every write goes to a new directory:

    <warehouse>/<table>/snapshots/<number>_<first>_<attempt>/   supersedes versions from <first> on (all if unset)
    <warehouse>/<table>/changes/<number>_<tag>_<attempt>/       appended rows

A version is committed once Spark writes its `_SUCCESS` marker. Readers scan the committed versions that no snapshot has
superseded, so an interrupted job leaves the table unchanged. Each table assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import batched, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from assaylake.operators.scaling.groups import latest_per_key
from assaylake.operators.scaling.joins import filter_by_keys
from assaylake.operators.scaling.sizing import prepare_join_side
from assaylake.settings import PENDING_BATCHES
from assaylake.sources.files import StorageFolder
from assaylake.sources.workspace import scratch_folder

SNAPSHOTS = "snapshots"
CHANGES = "changes"
FEED = "feed"

# Maximum number of keys to push down to the Parquet reader as a filter.
_MAX_PUSHDOWN_KEYS = 5_000

# For IN lists longer than this setting, the reader only skips pages outside the keys' min/max range.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# To skip pages within that range too, keys are repeated in shorter IN lists, provided this many lists are enough.
_MAX_IN_LISTS = 24

_listing_cache: ContextVar[dict[str, list["Version"]] | None] = ContextVar(
    "listings", default=None
)


class TableNotFoundError(LookupError):
    """Raised when reading a table that has no committed versions."""


class Version(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str

    @property
    def folder(self) -> str:
        """The path relative to the table directory."""
        return "/".join(self.path.split("/")[-2:])


@contextmanager
def listing_once() -> Iterator[None]:
    """Cache each table's directory listing within this context. Assumes the caller is the only writer."""
    token = _listing_cache.set({})
    try:
        yield
    finally:
        _listing_cache.reset(token)


def _collect_distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Collect up to `limit` distinct values of a column. Local DataFrames are read without running a Spark job."""
    if df.isLocal():
        return list(dict.fromkeys(value for value, in df.select(column).collect()))[
            :limit
        ]
    return df.select(column).distinct().limit(limit).toArrow().column(0).to_pylist()


def _build_key_filter(
    column: str, values: Sequence[int | str], in_threshold: int
) -> str:
    """Build an IN predicate as one SQL string, since creating thousands of literals from Python takes seconds."""

    def build_in_clause(items: Sequence[str]) -> str:
        return f"`{column}` IN ({', '.join(items)})"

    literals = [
        f"{value}L" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
        for value in values
    ]
    if in_threshold < len(literals) <= in_threshold * _MAX_IN_LISTS:
        return f"{build_in_clause(literals)} AND ({' OR '.join(map(build_in_clause, batched(literals, in_threshold)))})"
    return build_in_clause(literals) if literals else "false"


def build_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter that keeps nulls and IDs within the min/max range of `keys_df`.

    Numeric IDs tend to increase over time, so this lets a scan skip most files.
    """
    return F.isnull(column) | F.col(column).between(
        *keys_df.agg(F.min(column), F.max(column)).first()
    )


class Warehouse:
    """A directory of named tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or start an empty one in the shared scratch directory."""
        self.spark = spark
        self.root = (root or scratch_folder(spark)).rstrip("/")
        if re.search(r"[*?\[\]{}]", self.root):
            raise ValueError(
                f"Spark would take this folder for a pattern and not find its tables: {self.root}"
            )

    def path_of(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"not a valid table name: {name!r}")
        return f"{self.root}/{name}"

    def table(self, name: str) -> "Table":
        return Table(self, name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to table `name`."""
        return f"{self.path_of(name)}/stream"


class Table:
    """A table that supports overwrite and append. Use `auto_compact` if it is read after every append.

    Files are sorted by the `sorted_by` column, so `read_matching` on that column skips most Parquet pages. `retain`
    selects the rows to keep during compaction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        auto_compact: bool = False,
        sorted_by: str | None = None,
        retain: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = warehouse.spark
        self.name = name
        self.auto_compact = auto_compact
        self.sorted_by = sorted_by
        self.retain = retain
        self.folder = StorageFolder(self.spark, warehouse.path_of(name))
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        listings = _listing_cache.get()
        if listings is None:
            return self._list()
        if self.folder.path not in listings:
            listings[self.folder.path] = self._list()
        return listings[self.folder.path]

    def current_versions(self) -> list[Version]:
        """Return the versions that no snapshot has superseded."""
        current = []
        for version in self.versions():
            if version.kind == SNAPSHOTS:
                current = [
                    older for older in current if older.number < int(version.tag or 0)
                ]
            current.append(version)
        return current

    def superseded_paths(self) -> list[str]:
        """Return the paths superseded by a snapshot. Expire them only once no query or stream can still need them."""
        current = set(self.current_versions())
        return [version.path for version in self.versions() if version not in current]

    def exists(self) -> bool:
        return bool(self.versions())

    def has_tag(self, tag: str | None) -> bool:
        return tag is not None and any(
            version.tag == tag for version in self._appends()
        )

    def last_tag(self) -> str | None:
        return next((version.tag for version in reversed(self._appends())), None)

    def read(self) -> DataFrame:
        return self._scan(self._existing_versions())

    def read_matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read rows whose `on` columns match `keys_df`. Avoids shuffling the table if `keys_df` is small, as usual."""
        df = self._scan(self._existing_versions())
        first_key_type = keys_df.schema[on[0]].dataType
        if isinstance(first_key_type, LongType | StringType):
            values = _collect_distinct_values(keys_df, on[0], _MAX_PUSHDOWN_KEYS + 1)
            if len(values) <= _MAX_PUSHDOWN_KEYS and None not in values:
                df = df.filter(
                    _build_key_filter(
                        on[0],
                        values,
                        int(self.spark.conf.get(_IN_FILTER_THRESHOLD_SETTING)),
                    )
                )
                if len(on) == 1:
                    return df
            elif isinstance(first_key_type, LongType):
                df = df.filter(build_range_filter(keys_df, on[0]))
        distinct_keys = prepare_join_side(keys_df.select(*on).distinct())
        return (
            df.limit(0)
            if distinct_keys is None
            else filter_by_keys(df, distinct_keys, on)
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows appended with `tag`."""
        return self._scan(
            [version for version in self._appends() if version.tag == tag]
        )

    def read_changes(
        self, schema: str, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all appends, or only those in `paths`, including any superseded by a snapshot."""
        sources = [
            version.path
            for version in self._appends()
            if paths is None or version.path in paths
        ]
        return (
            self.spark.read.schema(schema).parquet(*sources)
            if sources
            else self.spark.createDataFrame([], schema)
        )

    def enable_change_feed(self) -> None:
        """Enable a change feed with one marker file per committed append, backfilling earlier appends."""
        self.folder.make(FEED)
        self._announce()

    def stream_appends(self) -> DataFrame:
        """Stream the `path` of each append, for use with `read_changes`. Uncommitted writes never appear."""
        self.enable_change_feed()
        return self.spark.readStream.text(f"{self.folder.path}/{FEED}").toDF("path")

    def register(self) -> None:
        """Register the table's current rows as a temporary view with the same name."""
        self.read().createOrReplaceTempView(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. `df` may be derived from this table."""
        self._publish(df, SNAPSHOTS, None)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, creating the table if needed. The write is skipped if `tag` is already committed."""
        if not self.has_tag(tag):
            self._publish(df, CHANGES, tag)
        if self.folder.has(FEED):
            self._announce()
        if self.auto_compact and self.needs_compaction():
            self._fold(self._worth_folding())

    def needs_compaction(self) -> bool:
        return len(self.current_versions()) > PENDING_BATCHES.of(self.spark)

    def compact(self) -> None:
        """Compact the current versions into a single snapshot if there is more than one."""
        if len(versions := self.current_versions()) > 1:
            self._fold(versions)

    def _worth_folding(self) -> list[Version]:
        """Select the recent versions to compact.

        Old versions that are larger than all later ones combined are skipped to limit write amplification.
        """
        versions = self.current_versions()
        sizes = [StorageFolder(self.spark, version.path).size() for version in versions]
        start = 0
        while start < PENDING_BATCHES.of(self.spark) // 2 and sizes[start] > sum(
            sizes[start + 1 :]
        ):
            start += 1
        return versions[start:]

    def _fold(self, versions: list[Version]) -> None:
        df = self._resolve(versions)
        df = self.retain(df) if self.retain else df
        self._publish(
            df.repartitionByRange(self.sorted_by) if self.sorted_by else df,
            SNAPSHOTS,
            str(versions[0].number),
        )

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions)

    def _list(self, pattern: str = f"{{{SNAPSHOTS},{CHANGES}}}/*") -> list[Version]:
        versions = []
        for marker in self.folder.glob(f"{pattern}/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            kind, folder_name = path.split("/")[-2:]
            number, tag, _ = folder_name.split("_")
            versions.append(Version(int(number), kind, tag, path))
        return sorted(versions)

    def _appends(self) -> list[Version]:
        return [version for version in self.versions() if version.kind == CHANGES]

    def _announce(self) -> None:
        missing_from_feed = takewhile(
            lambda version: not self.folder.has(f"{FEED}/{version.number}"),
            reversed(self._appends()),
        )
        for version in sorted(missing_from_feed):
            self.folder.write_text(f"{FEED}/{version.number}", version.path)

    def _existing_versions(self) -> list[Version]:
        versions = self.current_versions()
        if not versions:
            raise TableNotFoundError(f"no table {self.name!r} at {self.folder.path}")
        return versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions. Committed versions are immutable, so schemas are cached to save an inference job."""
        cache_key = min(version.folder for version in versions)
        paths = [version.path for version in versions]
        if (schema := self._schemas.get(cache_key)) is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        df = self.spark.read.parquet(*paths)
        self._schemas[cache_key] = df.schema
        return df

    def _next_number(self) -> int:
        return max((version.number for version in self.versions()), default=0) + 1

    def _publish(self, df: DataFrame, kind: str, tag: str | None) -> None:
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9-]+", tag):
            raise ValueError(
                f"a tag holds letters, digits and hyphens only, got {tag!r}"
            )
        folder = (
            f"{kind}/{self._next_number():010d}_{tag or ''}_{uuid.uuid4().hex[:12]}"
        )
        writer = (
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        ).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.folder.path}/{folder}")
        if kind == SNAPSHOTS:
            self._schemas.clear()
        self._schemas[folder] = df.schema
        if _listing_cache.get() is not None:
            self.versions().extend(self._list(folder))


class KeyedTable(Table):
    """A merge-on-read table that resolves each key to the row with the highest `order`.

    An upsert writes only the incoming rows, so its cost is independent of table size, and the result is unaffected by
    duplicates or arrival order. Callers represent deletes as tombstone rows, which prevent older rows from
    reappearing.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, keys: Sequence[str], order: Sequence[str]
    ):
        super().__init__(warehouse, name, auto_compact=True, sorted_by=keys[0])
        self.keys = list(keys)
        self.order = list(order)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Deduplicate `df` by key and upsert it. If keys are already unique, use `append` to avoid a shuffle."""
        self.append(latest_per_key(df, self.keys, self.order), tag)

    def read(self) -> DataFrame:
        return self.winners()

    def winners(self) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        return self._resolve(self._existing_versions())

    def read_matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read the latest rows whose key columns `on` match `keys_df`, filtering before deduplication."""
        return latest_per_key(super().read_matching(keys_df, on), self.keys, self.order)

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        """Merge versions into one row per key. Base rows with no later changes bypass the aggregation."""
        base_version, *later_versions = versions
        base = self._scan([base_version])
        if not later_versions:
            return base
        changes = self._scan(later_versions)
        candidates = filter_by_keys(base, changes, self.keys).unionByName(
            changes, allowMissingColumns=True
        )
        unchanged = filter_by_keys(base, changes, self.keys, "left_anti")
        return unchanged.unionByName(
            latest_per_key(candidates, self.keys, self.order), allowMissingColumns=True
        )


class RevisionedTable(KeyedTable):
    """A keyed table with last-write-wins semantics. `revision` holds the version number that wrote each row."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        super().__init__(warehouse, name, keys, ["revision"])

    def put(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert `df`, which must have at most one row per key."""
        self.append(
            df.withColumn("revision", F.lit(self._next_number()).cast("long")), tag
        )
