"""Size limits that control partitioning. They affect query plans but never the results of exact jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# Rows per block when splitting a large group before a window or join.
BLOCK_ROWS = Limit("spark.assaylake.blockRows", 50_000)

# Average number of rows per task when sorting a log.
SORT_ROWS = Limit("spark.assaylake.sortRows", 200_000)

# Maximum rows per side (queries and items) that a task scores pairwise at a time.
TILE_ROWS = Limit("spark.assaylake.tileRows", 4_096)

# Similarity join buckets that exceed this row count are split further.
BUCKET_ROWS = Limit("spark.assaylake.bucketRows", 1_024)

# Maximum rows per side (queries and items) that a task holds in memory, for fingerprints or short vectors.
CELL_ROWS = Limit("spark.assaylake.cellRows", 131_072)

# A table is broadcast only if its measured size is within both thresholds.
BROADCAST_ROWS = Limit("spark.assaylake.broadcastRows", 100_000)
BROADCAST_BYTES = Limit("spark.assaylake.broadcastBytes", 64 * 1024 * 1024)

# A keyed table is compacted once this many change batches have accumulated since its last snapshot.
PENDING_BATCHES = Limit("spark.assaylake.pendingBatches", 64)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
