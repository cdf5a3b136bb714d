"""Pair tool calls with their results, summarize tool usage and audit fingerprint search chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import bits, json
from assaylake.functions.time import epoch_micros
from assaylake.operators.conversations.events import (
    CALL_FINAL,
    PAYLOAD_COLUMNS,
    TOOL_RESULT,
    is_message,
    ordered_events,
    deduplicate_events,
    step_is,
    tool_output,
    explode_calls,
)
from assaylake.operators.scaling.blocks import BlockLayout
from assaylake.operators.scaling.groups import exact_medians, combine_summaries
from assaylake.sources.workspace import materialize

# Names of the assistant's built-in tools as they appear in the log.
FINGERPRINT_TOOL = "get_embedding"
SEARCH_TOOL = "search_similar_chemicals"
SAVE_MEMORY_TOOL = "save_user_memory"
DELETE_MEMORY_TOOL = "delete_user_memory"

_ORDER_COLUMNS = ["seq", "position"]


def calls_any_tool(*tool_names: str) -> Column:
    """Match final messages that call any of `tool_names`."""
    return (F.col("kind") == "final") & F.arrays_overlap(
        "calls.name", F.array(*map(F.lit, tool_names))
    )


def _extract_calls_and_results(events: DataFrame) -> tuple[DataFrame, BlockLayout]:
    """Return one row per final tool call or tool result, correlated by `call_id`, and their block layout."""
    steps, layout = ordered_events(
        events, is_message() & step_is(CALL_FINAL, TOOL_RESULT), "ts", *PAYLOAD_COLUMNS
    )
    call_id = F.when(step_is(TOOL_RESULT), F.col("tool_call_id")).otherwise(
        F.col("call.id")
    )
    return explode_calls(steps, CALL_FINAL).withColumn("call_id", call_id), layout


def _with_matching_call(
    tool_events: DataFrame, layout: BlockLayout, *fields: str
) -> DataFrame:
    """Add `answered`, the latest preceding call with the same id. Unlike a join, this stays linear with reused ids."""
    call = F.when(
        F.col("call.id").isNotNull(),
        F.struct(*_ORDER_COLUMNS, *(f"call.{field}" for field in fields)),
    )
    return layout.running(
        tool_events, _ORDER_COLUMNS, within=["call_id"], maxima={"answered": call}
    )


def pair_tool_results(events: DataFrame) -> DataFrame:
    """Pair each tool result with its matching call, if any."""
    results = _with_matching_call(
        *_extract_calls_and_results(events), "name", "args"
    ).filter(step_is(TOOL_RESULT))
    return results.select(
        "request_id",
        "seq",
        "call_id",
        tool_output().alias("output"),
        F.col("answered.seq").alias("call_seq"),
        "answered.name",
        "answered.args",
    )


def summarize_tool_usage(events: DataFrame) -> DataFrame:
    """Count calls, distinct requests and answered calls per tool, with median and maximum latency."""
    tool_events, layout = _extract_calls_and_results(events)
    tool_events = tool_events.withColumn("micros", epoch_micros("ts"))
    result = F.when(
        step_is(TOOL_RESULT) & F.col("call_id").isNotNull(), F.struct("seq", "micros")
    )
    paired = layout.running(
        tool_events,
        _ORDER_COLUMNS,
        within=["call_id"],
        minima={"answer": result},
        backward=True,
    )
    latency_expr = "(answer.micros - micros) / 1000 AS wait"
    calls = materialize(
        paired.filter(step_is(CALL_FINAL)).selectExpr(
            "call.name", "request_id", latency_expr
        )
    )
    counts = calls.groupBy("name").agg(
        F.count("*").alias("n_calls"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count("wait").alias("n_answered"),
        F.max("wait").alias("max_wait_ms"),
    )
    usage = combine_summaries(
        ["name"], counts, exact_medians(calls, ["name"], {"median_wait_ms": "wait"})
    )
    return usage.select(
        "name", "n_calls", "n_requests", "n_answered", "median_wait_ms", "max_wait_ms"
    )


def extract_result_fingerprints(events: DataFrame) -> DataFrame:
    """Parse tool results that are valid bitstrings into fingerprint vectors."""
    results = deduplicate_events(
        events.filter((F.col("kind") == "tool_result") & bits.is_bitstring("content")),
        "content",
    )
    return results.select(
        "request_id",
        "seq",
        bits.from_bitstring("content").alias("ecfp"),
        bits.bitstring_popcount("content").alias("on_bits"),
    )


def _filter_search_calls(calls: DataFrame) -> DataFrame:
    """Filter `calls` to similarity searches and extract their unvalidated bitstring as `argument`."""
    searches = calls.filter(F.col("call.name") == SEARCH_TOOL)
    return searches.withColumn(
        "argument", json.get_string_member(F.col("call.args"), "bitstring")
    )


def validate_search_arguments(events: DataFrame) -> DataFrame:
    """Check whether each similarity search was called with a valid bitstring."""
    final_messages = deduplicate_events(
        events.filter(calls_any_tool(SEARCH_TOOL)), "calls"
    )
    searches = _filter_search_calls(
        final_messages.select(
            "request_id", "seq", F.posexplode("calls").alias("position", "call")
        )
    )
    return searches.select(
        "request_id",
        *_ORDER_COLUMNS,
        bits.is_bitstring("argument").alias("valid"),
        F.length("argument").alias("n_chars"),
        bits.bitstring_error("argument").alias("error"),
    )


def audit_search_chains(events: DataFrame) -> DataFrame:
    """Check whether each search used the most recently computed fingerprint in its request.

    The model has to copy the fingerprint into the search arguments, which can introduce errors.
    """
    tool_events, layout = _extract_calls_and_results(events)
    tool_events = _with_matching_call(tool_events, layout, "name")
    is_fingerprint = (
        step_is(TOOL_RESULT)
        & (F.col("answered.name") == FINGERPRINT_TOOL)
        & bits.is_bitstring("content")
    )
    chain_events = tool_events.filter(
        is_fingerprint | (F.col("call.name") == SEARCH_TOOL)
    )
    fingerprint = F.when(
        step_is(TOOL_RESULT),
        F.struct("seq", bits.bitstring_to_words("content").alias("words")),
    )
    events_with_source = layout.running(
        chain_events, _ORDER_COLUMNS, maxima={"source": fingerprint}
    )
    searches = _filter_search_calls(events_with_source).withColumn(
        "words", bits.bitstring_to_words("argument")
    )
    verdict = (
        F.when(F.col("argument").isNull(), "no_argument")
        .when(F.col("words").isNull(), "malformed")
        .when(F.col("source").isNull(), "no_source")
        .when(F.col("words") == F.col("source.words"), "copied")
        .otherwise("altered")
    )
    return searches.select(
        "request_id",
        *_ORDER_COLUMNS,
        F.col("source.seq").alias("source_seq"),
        verdict.alias("verdict"),
        bits.hamming("words", "source.words").alias("n_flipped"),
    )
