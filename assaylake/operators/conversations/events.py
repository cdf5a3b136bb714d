"""Prepare the event log for order-dependent processing.

The log contains duplicates, late-arriving rows and gaps, and can be heavily skewed toward one request. State that
depends on earlier events is therefore computed with running aggregates over blocks of `seq`, so that no single task
has to process an entire request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import has_text
from assaylake.operators.scaling.blocks import BlockLayout, split_by_position

# Step types used to classify events. Tool calls take precedence over text in both chunks and final messages.
OTHER = 0
EMPTY_CHUNK = 1
TEXT_CHUNK = 2
CALL_CHUNK = 3
TEXT_FINAL = 4
CALL_FINAL = 5
TOOL_RESULT = 6

CHUNK_STEPS = (EMPTY_CHUNK, TEXT_CHUNK, CALL_CHUNK)
NON_EMPTY_FINAL_STEPS = (TEXT_FINAL, CALL_FINAL)

# Message payload columns, regardless of the sender's role.
PAYLOAD_COLUMNS = ("content", "calls", "blocks", "tool_call_id")


def step_is(*step_types: int) -> Column:
    return F.col("step").isin(*step_types)


def ordered_events(
    events: DataFrame, predicate: Column, *columns: str
) -> tuple[DataFrame, BlockLayout]:
    """Return deduplicated events matching `predicate`, with `step`, `n_calls` and `columns`, and their block layout."""
    n_calls = F.coalesce(F.array_size("calls"), F.lit(0))

    def classify_payload(call_step: int, text_step: int, empty_step: int) -> Column:
        return (
            F.when(n_calls > 0, call_step)
            .when(has_text("content"), text_step)
            .otherwise(empty_step)
        )

    step = (
        F.when(
            F.col("kind") == "chunk",
            classify_payload(CALL_CHUNK, TEXT_CHUNK, EMPTY_CHUNK),
        )
        .when(F.col("kind") == "final", classify_payload(CALL_FINAL, TEXT_FINAL, OTHER))
        .when(F.col("kind") == "tool_result", TOOL_RESULT)
        .otherwise(OTHER)
    )
    steps = events.withColumns({"step": step, "n_calls": n_calls}).filter(predicate)
    return split_by_position(
        steps.select("request_id", "seq", "step", "n_calls", *columns),
        ["request_id"],
        "seq",
    )


def is_message() -> Column:
    """Match final messages and tool results (about 10% of the log). The predicate is pushed down to the file scan."""
    return F.col("kind").isin("final", "tool_result")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id`, `seq` and `columns`, deduplicated by `request_id` and `seq`."""
    return events.select("request_id", "seq", *columns).dropDuplicates(
        ["request_id", "seq"]
    )


def explode_calls(steps: DataFrame, *step_types: int) -> DataFrame:
    """Explode `calls` into `call` and `position` for the given step types. Other events keep one row at position 0."""
    calls = F.posexplode_outer(F.when(step_is(*step_types), F.col("calls"))).alias(
        "position", "call"
    )
    return steps.select("*", calls).drop("calls").fillna({"position": 0})


def tool_output() -> Column:
    """Return a tool result as text: `blocks` as a JSON array, falling back to `content`."""
    return F.coalesce(
        F.concat(F.lit("["), F.array_join("blocks", ", "), F.lit("]")), F.col("content")
    )
