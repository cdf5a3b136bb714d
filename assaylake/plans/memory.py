"""Jobs that process the long-term memory operation log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.functions.models import Encoder
from assaylake.operators.memory import embedding, retrieval, writes
from assaylake.sources.inputs import read_table, read_tables, stream_table
from assaylake.sources.tables import Warehouse
from assaylake.streaming.memory import upsert_memories

MEMORY_TABLE = "memories"


def _read_memory_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memory_ops")


def validate_memory_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each save and delete operation, returning `ok` or the rejection reason."""
    return (
        writes.checked_writes(_read_memory_ops(spark, data_dir))
        .select("op_id", "op", "status")
        .distinct()
    )


def memory_write_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tool response for each save and delete operation."""
    return writes.write_replies(_read_memory_ops(spark, data_dir))


def memory_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's memory namespace and the number of users sharing it."""
    return writes.user_namespaces(_read_memory_ops(spark, data_dir))


def memory_store_merge(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Merge logged saves and deletes into the memory store and return its contents."""
    store = writes.MemoryStore(Warehouse(spark, warehouse), MEMORY_TABLE)
    store.merge(_read_memory_ops(spark, data_dir))
    return store.read().drop("embedding")


def stream_memory_state(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process pending writes and return the state of all memories, including deleted ones."""
    tables = Warehouse(spark, warehouse)
    store = writes.MemoryStore(tables, MEMORY_TABLE)
    ops_stream = stream_table(spark, data_dir, "memory_ops")
    upsert_memories(
        ops_stream, store, tables.stream_checkpoint(MEMORY_TABLE)
    ).awaitTermination()
    return store.state.read().drop("embedding")


def memory_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the user's five most relevant memories as of each lookup."""
    return retrieval.recall(_read_memory_ops(spark, data_dir))


def memory_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a semantic search over the user's current memories for each query."""
    ops = _read_memory_ops(spark, data_dir)
    return retrieval.search_by_meaning(
        retrieval.lookups(ops), writes.final_memories(ops)
    )


def memory_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's current memories with the highest term overlap for each query."""
    ops = _read_memory_ops(spark, data_dir)
    return retrieval.search_by_words(retrieval.lookups(ops), writes.final_memories(ops))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each memory value and query as a 1,024-dimensional vector of hashed term counts."""
    return embedding.with_hashed_terms(
        embedding.memory_texts(_read_memory_ops(spark, data_dir))
    ).drop("text")


def embed_with_model(
    spark: SparkSession,
    data_dir: str,
    *,
    load_encoder: Callable[[], Encoder] = embedding.load_subword_encoder
) -> DataFrame:
    """Embed each memory value and query in 1,024 dimensions with the given encoder (a lexical baseline by default)."""
    text_ops = _read_memory_ops(spark, data_dir).filter("op IN ('save', 'get')")
    return embedding.reembed(text_ops, load_encoder).select("op_id", "op", "embedding")


def memory_from_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild users' memories from the tool calls in their conversations."""
    return writes.memories_from_conversations(
        *read_tables(spark, data_dir, "agent_requests", "agent_events")
    )
