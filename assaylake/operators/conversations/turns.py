"""Segment events into model turns and reassemble streamed text and tool calls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.ordered import join_in_order
from assaylake.functions.text import has_text
from assaylake.operators.conversations.events import (
    CALL_CHUNK,
    CALL_FINAL,
    CHUNK_STEPS,
    NON_EMPTY_FINAL_STEPS,
    TEXT_CHUNK,
    TEXT_FINAL,
    ordered_events,
    step_is,
    explode_calls,
)
from assaylake.operators.scaling.blocks import BLOCK, BlockLayout


def with_turns(steps: DataFrame, layout: BlockLayout) -> DataFrame:
    """Add `turn`, `opens_turn`, `closes_turn`, `text_number` and `opens_text`.

    A chunk or non-empty final message opens a turn if none is open. The turn closes with the first update that ends at
    or after a non-empty final message. A text segment stays open until a final text message or the end of its turn.
    Each state therefore depends only on which event type occurred most recently.
    """
    seq = F.col("seq")
    is_non_empty_final = step_is(*NON_EMPTY_FINAL_STEPS)
    can_open_turn = step_is(*CHUNK_STEPS, *NON_EMPTY_FINAL_STEPS)
    ends_update = F.col("ends_update").eqNullSafe(True)

    def is_after(left: str, right: str) -> Column:
        return F.coalesce(F.col(left) > F.col(right), F.col(left).isNotNull())

    event_flags = {
        "_full": is_non_empty_final,
        "_update_end": ends_update,
        "_opener": can_open_turn,
        "_piece": step_is(TEXT_CHUNK),
    }
    steps = layout.running(
        steps,
        ["seq"],
        maxima={name: F.when(flag, seq) for name, flag in event_flags.items()},
    )
    steps = steps.withColumn(
        "closes_turn",
        ends_update & (is_non_empty_final | is_after("_full", "_update_end")),
    )

    end_flags = {
        "_turn_end": F.col("closes_turn"),
        "_text_end": F.col("closes_turn") | step_is(TEXT_FINAL),
    }
    steps = layout.running(
        steps,
        ["seq"],
        sums={"turn": end_flags["_turn_end"], "text_number": end_flags["_text_end"]},
        maxima={name: F.when(flag, seq) for name, flag in end_flags.items()},
    )
    return steps.withColumns(
        {
            "opens_turn": can_open_turn & ~is_after("_opener", "_turn_end"),
            "opens_text": step_is(TEXT_CHUNK, TEXT_FINAL)
            & ~is_after("_piece", "_text_end"),
        }
    ).drop(*event_flags, *end_flags)


def with_call_slots(steps: DataFrame, layout: BlockLayout) -> DataFrame:
    """Explode events into one row per call or fragment, and add the `epoch` and `slot` that identify the call.

    Each final message with tool calls ends an epoch. Within an epoch, the slot is a fragment's `call_index` or a final
    call's position in the `calls` array. Rows without a call have a null slot.
    """
    exploded = explode_calls(
        layout.running(steps, ["seq"], sums={"epoch": step_is(CALL_FINAL)}),
        CALL_CHUNK,
        CALL_FINAL,
    )
    call_index = F.coalesce("call.call_index", F.lit(0))
    return exploded.withColumn(
        "slot",
        F.when(step_is(CALL_CHUNK), call_index).when(
            step_is(CALL_FINAL), F.col("position")
        ),
    )


def ordered_fragment_value(field: str) -> Column:
    """Wrap a fragment's non-empty `field` in a (`seq`, `position`, `value`) struct, so `min` selects the earliest."""
    value = F.col("call")[field]
    return F.when(has_text(value), F.struct("seq", "position", value.alias("value")))


def segment_turns(events: DataFrame) -> DataFrame:
    """Return each turn's `seq` range and its chunk and item counts. `last_seq` is null if the turn never closed."""
    steps = with_turns(
        *ordered_events(
            events,
            step_is(*CHUNK_STEPS, *NON_EMPTY_FINAL_STEPS) | F.col("ends_update"),
            "ends_update",
        )
    )
    n_items = F.when(
        step_is(*NON_EMPTY_FINAL_STEPS), F.greatest("n_calls", F.lit(1))
    ).otherwise(0)
    turns = steps.groupBy("request_id", "turn").agg(
        F.min(
            F.when(step_is(*CHUNK_STEPS, *NON_EMPTY_FINAL_STEPS), F.col("seq"))
        ).alias("first_seq"),
        F.max(F.when(F.col("closes_turn"), F.col("seq"))).alias("last_seq"),
        F.count_if(step_is(*CHUNK_STEPS)).alias("n_chunks"),
        F.sum(n_items).alias("n_items"),
    )
    return turns.filter("first_seq IS NOT NULL")


def assemble_text(events: DataFrame) -> DataFrame:
    """Reassemble each streamed text segment and check whether it matches its final message, if any."""
    affects_text = step_is(TEXT_CHUNK, *NON_EMPTY_FINAL_STEPS) | F.col("ends_update")
    steps = with_turns(*ordered_events(events, affects_text, "ends_update", "content"))
    texts = _concat_fragments(
        steps.filter(step_is(TEXT_CHUNK, TEXT_FINAL)),
        ["request_id", "text_number"],
        piece=F.when(step_is(TEXT_CHUNK), F.col("content")),
        order=["seq"],
        firsts={
            "first_seq": F.when(step_is(TEXT_CHUNK), F.col("seq")),
            "final": F.when(step_is(TEXT_FINAL), F.struct("seq", "content")),
        },
    )
    return texts.filter("n_pieces > 0").selectExpr(
        "request_id",
        "first_seq",
        "n_pieces",
        "text",
        "final.seq AS final_seq",
        "final.content = text AS matches_final",
    )


def assemble_tool_calls(events: DataFrame) -> DataFrame:
    """Reassemble each streamed tool call from its first non-empty id and name and its ordered argument fragments."""
    call_events = with_call_slots(
        *ordered_events(events, step_is(CALL_CHUNK, CALL_FINAL), "calls")
    )
    calls = _concat_fragments(
        call_events.filter(step_is(CALL_CHUNK)),
        ["request_id", "epoch", "slot"],
        piece=F.coalesce("call.args", F.lit("")),
        order=["seq", "position"],
        firsts={
            "first_seq": F.col("seq"),
            "id": ordered_fragment_value("id"),
            "name": ordered_fragment_value("name"),
        },
    )
    return calls.selectExpr(
        "request_id",
        "epoch",
        "slot AS call_index",
        "coalesce(id.value, '') AS call_id",
        "coalesce(name.value, '') AS name",
        "text AS args",
        "n_pieces AS n_fragments",
        "first_seq",
    )


def _concat_fragments(
    df: DataFrame,
    keys: Sequence[str],
    piece: Column,
    order: Sequence[str],
    firsts: Mapping[str, Column],
) -> DataFrame:
    """Concatenate non-null fragments per key in `order`, returning `text`, `n_pieces` and the minima of `firsts`.

    Fragments are pre-aggregated per block, so the final aggregation collects no more data than the text it returns.
    """
    per_block = df.groupBy(*keys, BLOCK).agg(
        join_in_order(piece, "", *order).alias("text"),
        F.count(piece).alias("n_pieces"),
        *(F.min(value).alias(name) for name, value in firsts.items()),
    )
    return per_block.groupBy(*keys).agg(
        join_in_order("text", "", BLOCK).alias("text"),
        F.sum("n_pieces").alias("n_pieces"),
        *(F.min(name).alias(name) for name in firsts),
    )
