"""`foreachBatch` helpers for exactly-once table writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake.sources.tables import listing_once
from assaylake.sources.workspace import materialize

_AQE_SETTING = "spark.sql.adaptive.enabled"

BatchHandler = Callable[[DataFrame, str], None]


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch, tag)` for each micro-batch.

    On restart, Spark replays the unfinished batch, which gets the same tag. Tables skip tags that are already
    committed, so passing the tag to every write makes the replay idempotent: only the missing writes are applied.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with listing_once():
            handler(batch, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def for_each_stateful_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `for_each_batch` on a stream with stateful deduplication or aggregation.

    State only advances if each batch is fully computed once, so batches are materialized even if the handler writes
    nothing. Spark disables adaptive query execution (AQE) for the stateful step; the original setting is restored for
    the handler's joins.
    """
    session_aqe = stream.sparkSession.conf.get(_AQE_SETTING)

    def process_batch(batch: DataFrame, tag: str) -> None:
        materialized = materialize(batch)
        conf = batch.sparkSession.conf
        stateful_aqe = conf.get(_AQE_SETTING)
        conf.set(_AQE_SETTING, session_aqe)
        try:
            handler(materialized, tag)
        finally:
            conf.set(_AQE_SETTING, stateful_aqe)

    return for_each_batch(
        stream, process_batch, checkpoint, trigger_interval, output_mode
    )
