"""Streaming upserts into the memory store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.memory.writes import MemoryStore
from assaylake.streaming.runner import for_each_batch


def upsert_memories(
    ops: DataFrame,
    store: MemoryStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the store. The table resolves late and duplicate writes, so the query is stateless."""
    return for_each_batch(ops, store.merge, checkpoint, trigger_interval)
