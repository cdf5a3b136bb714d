"""Response event log, built incrementally from the stream of model and tool events."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.conversations.events import PAYLOAD_COLUMNS
from assaylake.operators.conversations.payloads import with_response_objects
from assaylake.operators.conversations.responses import build_response_events
from assaylake.operators.scaling.joins import join_sized_lookup
from assaylake.operators.scaling.sizing import SizedFrame, materialize_with_size
from assaylake.sources.tables import (
    RevisionedTable,
    Table,
    Warehouse,
    build_range_filter,
)
from assaylake.streaming.runner import for_each_batch

_EVENT_COLUMNS = ["request_id", "seq", "ts", "kind", "ends_update", *PAYLOAD_COLUMNS]
_NULL_START_EXPR = "cast(NULL AS struct<seq: bigint, n_events: bigint, n_turns: bigint, n_items: bigint>) AS start"
_AFTER_START_FILTER = "start IS NULL OR seq > start.seq"
_NOT_LOGGED_FILTER = "logged_to IS NULL OR seq >= logged_to"


class ResponseLog:
    """An append-only log of response events that writes each `(request_id, out_seq)` exactly once.

    An event is logged once all earlier `seq` values of its request have arrived, since its position is then final. Rows
    after a gap are buffered in the inbox until the gap is filled or the request is closed. `read` includes provisional
    events for those rows, so it always equals `build_response_events` applied to all input.

    Each request's cursor holds `logged_to`, the first unlogged `seq`, and `start`, its last cleanly completed turn.
    A batch resumes only its own requests from that point, and inbox compaction drops the rows before it.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.log = Table(warehouse, name, auto_compact=True)
        self.cursors = RevisionedTable(warehouse, f"{name}_cursors", ["request_id"])
        self.inbox = Table(
            warehouse,
            f"{name}_inbox",
            auto_compact=True,
            sorted_by="request_id",
            retain=self._still_needed,
        )

    def follow(
        self, events: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            events.select(*_EVENT_COLUMNS), self._extend, checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.log.read().unionByName(self.pending())

    def deliver(self, requests: DataFrame) -> DataFrame:
        """Return client-facing events, with the response object attached to those that start or end a turn."""
        return with_response_objects(self.read(), requests)

    def pending(self) -> DataFrame:
        """Return the events blocked by a sequence gap, numbered as if the missing rows never arrive."""
        max_seqs = (
            self.inbox.read().groupBy("request_id").agg(F.max("seq").alias("seq"))
        )
        blocked_requests = max_seqs.join(
            self.cursors.read(), "request_id", "left"
        ).filter(_NOT_LOGGED_FILTER)
        pending_cursors = materialize_with_size(
            blocked_requests.drop("seq", "revision")
        )
        if not pending_cursors.n_rows:
            return self.log.read().limit(0)
        return self._unlogged_events(
            _join_requests(self.inbox.read(), pending_cursors), pending_cursors
        )

    def close(self, requests: DataFrame) -> None:
        """Flush pending events for the given `request_id`s to the log without waiting for missing rows.

        Rows that later arrive for a skipped gap are dropped. Call this only while the stream is stopped.
        """
        self._catch_up()
        self._log(self._cursors_of(requests), uuid.uuid4().hex, closing=True)

    def _extend(self, batch: DataFrame, tag: str) -> None:
        self._catch_up()
        if not self.log.has_tag(tag):
            cursors = self._cursors_of(batch)
            self.inbox.append(
                _join_requests(batch, cursors)
                .filter(_NOT_LOGGED_FILTER)
                .select(*_EVENT_COLUMNS),
                tag,
            )
            self._log(cursors, tag, closing=False)

    def _log(self, cursors: SizedFrame, tag: str, closing: bool) -> None:
        if cursors.fits:
            inbox = self.inbox.read_matching(cursors.rows, ["request_id"])
        else:
            inbox = self.inbox.read().filter(
                build_range_filter(cursors.rows, "request_id")
            )
        events = _join_requests(inbox, cursors)
        if not closing:
            gaps = materialize_with_size(
                _find_first_gaps(events).join(cursors.rows, "request_id")
            )
            events = _join_requests(inbox, gaps).filter("seq < gap")
        self.log.append(self._unlogged_events(events, cursors), tag)
        self._catch_up()

    def _catch_up(self) -> None:
        """Advance the cursors past the latest log append.

        Cursors are derived from the log, so a failure between the two writes loses no data.
        """
        tag = self.log.last_tag()
        if tag is None or self.cursors.has_tag(tag):
            return
        start_expr = "struct(seq, out_seq + 1 AS n_events, turn + 1 AS n_turns, resume_index AS n_items)"
        cursor_updates = self.log.read_tagged(tag).selectExpr(
            "request_id",
            "seq + 1 AS logged_to",
            f"if(resume_index IS NOT NULL, {start_expr}, NULL) AS start",
        )
        self.cursors.put(self._furthest(cursor_updates), tag)

    def _cursors_of(self, requests: DataFrame) -> SizedFrame:
        return materialize_with_size(
            self._furthest(
                requests.selectExpr(
                    "request_id", "bigint(NULL) AS logged_to", _NULL_START_EXPR
                )
            )
        )

    def _furthest(self, cursors: DataFrame) -> DataFrame:
        """Merge `cursors` with the matching stored cursors, keeping the maximum position per request."""
        if self.cursors.exists():
            cursors = cursors.unionByName(
                self.cursors.read_matching(cursors, ["request_id"]).drop("revision")
            )
        return cursors.groupBy("request_id").agg(
            F.max("logged_to").alias("logged_to"), F.max("start").alias("start")
        )

    def _still_needed(self, events: DataFrame) -> DataFrame:
        return (
            _join_requests(events, self._cursors_of(events))
            .filter(_AFTER_START_FILTER)
            .select(*_EVENT_COLUMNS)
        )

    @staticmethod
    def _unlogged_events(events: DataFrame, cursors: SizedFrame) -> DataFrame:
        tail_events = build_response_events(events.filter(_AFTER_START_FILTER))
        offset_fields = {
            "out_seq": "n_events",
            "turn": "n_turns",
            "output_index": "n_items",
            "resume_index": "n_items",
        }
        renumbered = (
            _join_requests(tail_events, cursors)
            .filter(_NOT_LOGGED_FILTER)
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(F.col("start")[field], F.lit(0))
                    for name, field in offset_fields.items()
                }
            )
        )
        return renumbered.select(*tail_events.columns)


def _join_requests(events: DataFrame, request_lookup: SizedFrame) -> DataFrame:
    """Inner join events to a per-request lookup, keeping skewed requests distributed across tasks."""
    return join_sized_lookup(events, request_lookup, ["request_id"], ["seq"])


def _find_first_gaps(events: DataFrame) -> DataFrame:
    """Return the first missing `seq` at or after each request's cursor, as `gap`."""
    positions = events.filter(_NOT_LOGGED_FILTER).selectExpr(
        "request_id",
        "stack(3, seq, true, seq + 1, false, coalesce(logged_to, 0L), false) AS (place, arrived)",
    )
    missing = (
        positions.groupBy("request_id", "place")
        .agg(F.bool_or("arrived").alias("arrived"))
        .filter("NOT arrived")
    )
    return missing.groupBy("request_id").agg(F.min("place").alias("gap"))
