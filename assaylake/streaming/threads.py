"""Thread histories, built incrementally from the request and event streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.conversations import threads
from assaylake.operators.conversations.events import is_message
from assaylake.operators.scaling.blocks import split_by_position
from assaylake.sources.tables import RevisionedTable, Table, Warehouse
from assaylake.sources.workspace import materialize
from assaylake.streaming.runner import for_each_stateful_batch

_REQUEST_COLUMNS = ["request_id", "thread", "received_at"]


class ThreadHistory:
    """A table with one row per thread and message, always equal to `merge_messages` applied to all input so far.

    A stream-stream join would keep every event in state indefinitely, with all events of a skewed request in one
    partition. Instead, requests are stored in one table, and only events that arrive before their request are buffered
    in another. Each batch looks up only its own requests and messages, in files sorted by request ID and message key
    hash respectively.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.messages = RevisionedTable(
            warehouse, name, ["message_hash", *threads.MESSAGE_KEY]
        )
        self.requests = Table(
            warehouse, f"{name}_requests", auto_compact=True, sorted_by="request_id"
        )
        self.early_events = Table(
            warehouse,
            f"{name}_early_events",
            auto_compact=True,
            sorted_by="request_id",
            retain=self._still_waiting,
        )

    def follow(
        self,
        requests: DataFrame,
        events: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        combined = requests.select(
            "request_id", threads.thread_key(), "received_at", "input_items"
        ).unionByName(
            events.filter(is_message()).select(*threads.EVENT_COLUMNS),
            allowMissingColumns=True,
        )
        return for_each_stateful_batch(
            combined.dropDuplicates(["request_id", "seq"]),
            self._merge,
            checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read the thread histories. Positions are computed on read, since a late message shifts all later ones."""
        numbered = threads.number_messages(self.messages.read(), self.requests.read())
        return numbered.select(
            *threads.HISTORY_COLUMNS, "n_versions", "calls", "blocks", "tool_call_id"
        )

    def _merge(self, batch: DataFrame, tag: str) -> None:
        new_requests = batch.filter("seq IS NULL").select(
            *_REQUEST_COLUMNS, "input_items"
        )
        new_events = batch.filter("seq IS NOT NULL").select(*threads.EVENT_COLUMNS)
        requests = new_requests.select(*_REQUEST_COLUMNS)
        if self.requests.exists():
            requests = materialize(
                requests.unionByName(
                    self.requests.read_matching(new_events, ["request_id"])
                )
            )

        versions = threads.extract_output_messages(new_events, requests)
        versions = versions.unionByName(
            threads.extract_input_messages(new_requests), allowMissingColumns=True
        )
        if self.early_events.exists():
            buffered_events = self.early_events.read_matching(
                new_requests, ["request_id"]
            )
            versions = versions.unionByName(
                threads.extract_output_messages(buffered_events, new_requests)
            )
        if self.messages.exists():
            versions = materialize(versions)
            existing_messages = self.messages.read_matching(
                _with_message_hash(versions), self.messages.keys
            )
            versions = versions.unionByName(
                existing_messages.drop("message_hash", "revision")
            )

        split_events, blocks = split_by_position(new_events, ["request_id"], "seq")
        unmatched = (
            blocks.join(split_events, requests, "left")
            .filter(F.col("thread").isNull())
            .select(*threads.EVENT_COLUMNS)
        )

        # Order matters: each write reads only its own table and those written later, so a replay sees the same inputs.
        self.messages.put(_with_message_hash(threads.merge_versions(versions)), tag)
        self.early_events.append(unmatched, tag)
        self.requests.append(new_requests.select(*_REQUEST_COLUMNS), tag)

    def _still_waiting(self, events: DataFrame) -> DataFrame:
        return events.join(
            self.requests.read_matching(events, ["request_id"]),
            "request_id",
            "left_anti",
        )


def _with_message_hash(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message_hash", F.xxhash64(*threads.MESSAGE_KEY))
