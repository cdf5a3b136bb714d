"""Jobs that process the research assistant's request and event logs."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.functions.time import epoch_seconds, iso_text
from assaylake.operators.conversations import (
    payloads,
    requests,
    responses,
    threads,
    tools,
    turns,
)
from assaylake.sources.inputs import read_table, stream_table
from assaylake.sources.tables import Warehouse
from assaylake.streaming.monitoring import ErrorCounts
from assaylake.streaming.responses import ResponseLog
from assaylake.streaming.threads import ThreadHistory


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_requests")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_events")


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's thread, user and outcome, warning if any requests are anonymous."""
    request_log = _requests(spark, data_dir)
    requests.warn_of_anonymous_requests(request_log)
    return requests.request_intake(request_log)


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's `received_at` as an ISO 8601 string and as epoch seconds."""
    timestamp_cols = iso_text("received_at").alias("iso_text"), epoch_seconds(
        "received_at"
    ).alias("epoch_seconds")
    return requests.per_request(_requests(spark, data_dir), "received_at").select(
        "request_id", *timestamp_cols
    )


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request's input into ordered chat messages."""
    return requests.normalize_messages(_requests(spark, data_dir))


def segment_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's events into model turns."""
    return turns.segment_turns(_read_events(spark, data_dir))


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble streamed text from its deltas and compare it with the completed message."""
    return turns.assemble_text(_read_events(spark, data_dir))


def assemble_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each streamed tool call from its deltas."""
    return turns.assemble_tool_calls(_read_events(spark, data_dir))


def number_output_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an output index to each streamed or completed tool call and text item."""
    return responses.number_output_items(_read_events(spark, data_dir))


def reconcile_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match completed tool calls to streamed tool calls by list position."""
    return responses.reconcile_tool_calls(_read_events(spark, data_dir))


def collect_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each successful request's completed items in order, along with its user."""
    return responses.collect_responses(
        _requests(spark, data_dir), _read_events(spark, data_dir)
    )


def deliver_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each turn's initial and final response objects with the resolved ID, timestamp and completed items."""
    boundary_events = responses.build_response_events(
        _read_events(spark, data_dir)
    ).filter(payloads.is_turn_boundary())
    return payloads.with_response_objects(
        boundary_events, _requests(spark, data_dir)
    ).selectExpr(
        "request_id",
        "turn",
        "event_type",
        "seq",
        "real_id AS response_id",
        "created_at",
        "n_items",
        "response_json",
    )


def pair_tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tool result to its tool call."""
    return tools.pair_tool_results(_read_events(spark, data_dir))


def tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call volume, response frequency and latency per tool."""
    return tools.summarize_tool_usage(_read_events(spark, data_dir))


def returned_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fingerprint bitstrings from tool results and convert them to vectors."""
    return tools.extract_result_fingerprints(_read_events(spark, data_dir))


def validate_bitstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fingerprint argument of each logged similarity search."""
    return tools.validate_search_arguments(_read_events(spark, data_dir))


def search_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model passed each fingerprint unchanged from the upstream tool to the search call."""
    return tools.audit_search_chains(_read_events(spark, data_dir))


def sanitize_tool_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tool results into content blocks and drop fields that the model rejects as input."""
    return payloads.explode_sanitized_blocks(_read_events(spark, data_dir))


def replace_placeholder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder IDs in event metadata with the actual response ID."""
    return payloads.replace_placeholder_ids(
        _read_events(spark, data_dir), _requests(spark, data_dir)
    )


def merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each thread's message history from the request and event logs."""
    return threads.merge_messages(
        _requests(spark, data_dir), _read_events(spark, data_dir)
    )


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's size, tool usage and last message."""
    return threads.summarize_threads(
        _requests(spark, data_dir), _read_events(spark, data_dir)
    )


def stream_response_events(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process pending events and return the response log."""
    tables = Warehouse(spark, warehouse)
    log = ResponseLog(tables, "responses")
    log.follow(
        stream_table(spark, data_dir, "agent_events"),
        tables.stream_checkpoint("responses"),
    ).awaitTermination()
    return log.read().select(
        "request_id", "out_seq", "seq", "event_type", "output_index", "delta", "item_id"
    )


def stream_thread_state(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process pending requests and events and return the stored thread histories."""
    tables = Warehouse(spark, warehouse)
    history = ThreadHistory(tables, "threads")
    streams = stream_table(spark, data_dir, "agent_requests"), stream_table(
        spark, data_dir, "agent_events"
    )
    history.follow(*streams, tables.stream_checkpoint("threads")).awaitTermination()
    return history.read().select(*threads.HISTORY_COLUMNS, "n_versions")


def stream_error_counts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Process pending requests and return hourly counts of requests, failures and storage outages."""
    tables = Warehouse(spark, warehouse)
    counts = ErrorCounts(tables, "error_counts")
    request_stream = stream_table(spark, data_dir, "agent_requests")
    counts.follow(
        request_stream, tables.stream_checkpoint("error_counts")
    ).awaitTermination()
    return counts.read()
