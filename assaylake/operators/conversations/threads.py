"""Build ordered thread histories across requests, upserting messages by id while keeping their original position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.conversations.events import PAYLOAD_COLUMNS, is_message
from assaylake.operators.conversations.requests import given_thread_id, per_request
from assaylake.operators.scaling.blocks import split_by_position, split_by_range
from assaylake.sources.workspace import materialize

MESSAGE_KEY = ["thread", "slot"]
EVENT_COLUMNS = ["request_id", "seq", "kind", "message_id", *PAYLOAD_COLUMNS]
HISTORY_COLUMNS = [
    "first_request_id",
    "thread_id",
    "position",
    "message_id",
    "role",
    "content",
    "n_calls",
    "request_id",
]

_VERSION_COLUMNS = [
    "request_id",
    "role",
    "content",
    "n_calls",
    "calls",
    "blocks",
    "tool_call_id",
]
_SENT, _RECEIVED = 0, 1


def thread_key() -> Column:
    """Return a request's thread key: its explicit thread id, falling back to its request id."""
    thread_id = given_thread_id()
    fallback_request_id = F.when(thread_id.isNull(), F.col("request_id"))
    return F.struct(
        thread_id.alias("id"), fallback_request_id.alias("lone_request")
    ).alias("thread")


def extract_input_messages(requests: DataFrame) -> DataFrame:
    """Extract input items as message versions. `requests` must be deduplicated and have a `thread` column."""
    items = requests.select(
        "*", F.posexplode("input_items").alias("seq", "item")
    ).selectExpr(
        "thread",
        "received_at",
        "request_id",
        "seq",
        "item.id AS message_id",
        "item.role",
        "item.content",
        "0 AS n_calls",
    )
    return _to_message_versions(items, _SENT)


def extract_output_messages(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract final messages and tool results as message versions.

    `requests` must be deduplicated and have a `thread` column.
    """
    messages, layout = split_by_position(
        events.filter(is_message()).select(*EVENT_COLUMNS), ["request_id"], "seq"
    )
    is_assistant = F.col("kind") == "final"
    calls = F.when(is_assistant, F.col("calls"))
    thread_messages = layout.join(
        messages, requests.select("request_id", "thread", "received_at")
    ).withColumns(
        {
            "role": F.when(is_assistant, "assistant").otherwise("tool"),
            "n_calls": F.coalesce(F.array_size(calls), F.lit(0)),
            "calls": calls,
        }
    )
    return _to_message_versions(thread_messages, _RECEIVED)


def _to_message_versions(messages: DataFrame, direction: int) -> DataFrame:
    """Add each message's sort key within its thread and its merge key `slot` (its id, or the sort key if null)."""
    sort_key = F.expr(
        f"struct(received_at, request_id, {direction} AS direction, bigint(seq) AS seq)"
    )
    return messages.select(
        "thread",
        F.struct(
            "message_id", F.when(F.col("message_id").isNull(), sort_key).alias("place")
        ).alias("slot"),
        sort_key.alias("first_place"),
        sort_key.alias("last_place"),
        F.lit(1).cast("long").alias("n_versions"),
        *(name for name in _VERSION_COLUMNS if name in messages.columns),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per message, keeping the earliest position and the latest values.

    The output schema matches the input, so a stored history can be merged incrementally with new versions.
    """
    values = F.struct(*(name for name in _VERSION_COLUMNS if name in versions.columns))
    merged = versions.groupBy(*MESSAGE_KEY).agg(
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
        F.sum("n_versions").alias("n_versions"),
        F.max_by(values, "last_place").alias("values"),
    )
    return merged.select(
        *MESSAGE_KEY, "first_place", "last_place", "n_versions", "values.*"
    )


def number_messages(merged: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a 1-based `position` within the thread, `thread_id` and `first_request_id` to merged messages."""
    merged, layout = split_by_range(merged, ["thread"], ["first_place"])
    numbered = layout.running(merged, ["first_place"], sums={"n_before": F.lit(1)})
    return layout.join(
        numbered, _aggregate_threads(requests).select("thread", "first_request_id")
    ).withColumns(
        {
            "thread_id": F.col("thread.id"),
            "position": F.col("n_before") + 1,
            "message_id": F.col("slot.message_id"),
        }
    )


def merge_messages(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Build the message history of every thread. Events with no matching request are dropped."""
    requests = per_request(requests, thread_key(), "received_at", "input_items")
    return number_messages(
        materialize(_merge_thread_messages(requests, events)), requests
    ).select(*HISTORY_COLUMNS)


def summarize_threads(
    requests: DataFrame, events: DataFrame, max_chars: int = 300
) -> DataFrame:
    """Summarize each thread's size and tool usage, with its last message truncated to `max_chars` characters."""
    requests = per_request(requests, thread_key(), "received_at", "input_items")
    preview = F.left(F.coalesce("content", F.lit("")), F.lit(max_chars))
    message_stats = (
        _merge_thread_messages(requests, events)
        .groupBy("thread")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("n_calls") > 0).alias("n_tool_call_messages"),
            F.max_by(preview, "first_place").alias("last_message"),
        )
    )
    summary = _aggregate_threads(requests).join(message_stats, "thread", "left")
    return summary.fillna(
        {"n_messages": 0, "n_tool_call_messages": 0, "last_message": "NO RESPONSE"}
    ).select(
        "first_request_id",
        F.col("thread.id").alias("thread_id"),
        "n_requests",
        *message_stats.columns[1:],
    )


def _merge_thread_messages(requests: DataFrame, events: DataFrame) -> DataFrame:
    inputs = extract_input_messages(requests)
    return merge_versions(
        inputs.unionByName(
            extract_output_messages(events, requests).select(*inputs.columns)
        )
    )


def _aggregate_threads(requests: DataFrame) -> DataFrame:
    return requests.groupBy("thread").agg(
        F.min("request_id").alias("first_request_id"), F.count("*").alias("n_requests")
    )
