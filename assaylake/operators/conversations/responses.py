"""Build client-facing output: indexed output items, streaming response events and complete responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.identity import PLACEHOLDER_PREFIX
from assaylake.functions.ordered import collect_in_order
from assaylake.functions.text import null_if_empty
from assaylake.operators.conversations.events import (
    CALL_CHUNK,
    CALL_FINAL,
    NON_EMPTY_FINAL_STEPS,
    OTHER,
    PAYLOAD_COLUMNS,
    TEXT_CHUNK,
    TEXT_FINAL,
    TOOL_RESULT,
    is_message,
    ordered_events,
    step_is,
    tool_output,
    explode_calls,
)
from assaylake.operators.conversations.requests import per_request, user_id
from assaylake.operators.conversations.turns import (
    ordered_fragment_value,
    with_call_slots,
    with_turns,
)
from assaylake.operators.scaling.blocks import BlockLayout
from assaylake.sources.workspace import materialize

_ORDER_COLUMNS = ["seq", "position"]
_CALL_KEY = ["epoch", "slot"]


def _with_output_index(steps: DataFrame, layout: BlockLayout) -> DataFrame:
    """Explode events by call and add `output_index` and `next_index` (the request's item counter after the row).

    A call is assigned its index at its first occurrence, in either a fragment or a final message, and keeps it. Text
    chunks use the current counter value, which is only reserved by the final text message.
    """
    occurrences = layout.running(
        with_call_slots(steps, layout),
        _ORDER_COLUMNS,
        within=_CALL_KEY,
        minima={
            "first_mention": F.struct(*_ORDER_COLUMNS),
            "streamed_id": ordered_fragment_value("id"),
        },
    )
    occurrences = occurrences.withColumn(
        "opens_call", F.col("slot").isNotNull() & F.col("first_mention").isNull()
    )
    increments_counter = F.col("opens_call") | step_is(TEXT_FINAL)
    counted = layout.running(
        occurrences, _ORDER_COLUMNS, sums={"counter": increments_counter}
    )
    assigned_index = F.when(F.col("opens_call"), F.col("counter"))
    return layout.running(
        counted, _ORDER_COLUMNS, within=_CALL_KEY, minima={"taken": assigned_index}
    ).withColumns(
        {
            "output_index": F.coalesce("taken", "counter"),
            "next_index": F.col("counter") + increments_counter.cast("int"),
        }
    )


def _item_type() -> Column:
    return (
        F.when(step_is(CALL_CHUNK, CALL_FINAL), "function_call")
        .when(step_is(TEXT_CHUNK, TEXT_FINAL), "message")
        .when(step_is(TOOL_RESULT), "function_call_output")
    )


def _item_fields() -> list[Column]:
    """Return the columns of an output item. `body` comes from the completed message, never from streamed chunks."""
    body = (
        F.when(step_is(CALL_FINAL), F.col("call.args"))
        .when(step_is(TEXT_FINAL), F.col("content"))
        .when(step_is(TOOL_RESULT), tool_output())
    )
    call_id = F.when(step_is(TOOL_RESULT), F.col("tool_call_id")).otherwise(
        F.col("call.id")
    )
    fields = {
        "item_type": _item_type(),
        "call_id": call_id,
        "name": F.col("call.name"),
        "body": body,
    }
    return [value.alias(name) for name, value in fields.items()]


def number_output_items(events: DataFrame) -> DataFrame:
    """Assign an output index to every streamed or final tool call and text message."""
    items = _with_output_index(
        *ordered_events(
            events, step_is(TEXT_CHUNK, CALL_CHUNK, *NON_EMPTY_FINAL_STEPS), "calls"
        )
    )
    return items.select(
        "request_id", *_ORDER_COLUMNS, _item_type().alias("item_type"), "output_index"
    )


def reconcile_tool_calls(events: DataFrame) -> DataFrame:
    """Match each final tool call to the streamed call in the same slot and check whether their ids are equal."""
    items = _with_output_index(
        *ordered_events(events, step_is(CALL_CHUNK, *NON_EMPTY_FINAL_STEPS), "calls")
    )
    return items.filter(step_is(CALL_FINAL)).selectExpr(
        "request_id",
        *_ORDER_COLUMNS,
        "call.id AS call_id",
        "call.name",
        "call.args",
        "first_mention.seq AS streamed_seq",
        "if(opens_call, NULL, coalesce(streamed_id.value, '') = coalesce(call.id, '')) AS same_call",
        "output_index",
    )


def collect_responses(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per completed output item of each successful request, with its `position` and `user_id`."""
    steps, layout = ordered_events(
        events, is_message() & ~step_is(OTHER), *PAYLOAD_COLUMNS
    )
    users = per_request(
        requests.filter("error_text IS NULL"), null_if_empty(user_id()).alias("user_id")
    )
    items = layout.running(
        explode_calls(layout.join(steps, users), CALL_FINAL),
        _ORDER_COLUMNS,
        sums={"n_before": F.lit(1)},
    )
    return items.select(
        "request_id", F.col("n_before").alias("position"), *_item_fields(), "user_id"
    )


def build_response_events(events: DataFrame) -> DataFrame:
    """Build the events sent to a streaming client, numbered by `out_seq` within each request.

    `item` is set on added and done events, and `output` lists a completed turn's tool calls and text messages. Ids are
    derived from log positions, so they are deterministic across runs. A completed turn with no pending calls sets
    `resume_index`, the next available output index. Later events depend on no other state from before that point.
    """
    source_events = materialize(_with_emitted_events(events))
    emitted = source_events.select("*", F.posexplode("emits").alias("offset", "event"))
    event = F.col("event")
    is_item_event = ~event.isin("created", "completed")
    response_events = emitted.select(
        "request_id",
        (F.col("n_before") + F.col("offset")).alias("out_seq"),
        "seq",
        "ts",
        F.concat(F.lit("response."), event).alias("event_type"),
        F.concat(F.lit(PLACEHOLDER_PREFIX), F.lpad(F.hex("request_id"), 16, "0")).alias(
            "response_id"
        ),
        "turn",
        F.when(is_item_event, F.col("output_index")).alias("output_index"),
        F.when(is_item_event, F.col("item.id")).alias("item_id"),
        F.when(event.endswith(".delta"), F.col("delta")).alias("delta"),
        F.when(is_item_event & ~event.endswith(".delta"), F.col("item")).alias("item"),
        F.when(event == "completed", F.col("resume_index")).alias("resume_index"),
    )
    ordered_items = collect_in_order("item", "n_before")
    outputs = (
        source_events.filter(step_is(*NON_EMPTY_FINAL_STEPS))
        .groupBy("request_id", "turn")
        .agg(ordered_items.alias("output"))
    )
    is_completed = F.col("event_type") == "response.completed"
    completed_events = response_events.filter(is_completed).join(
        outputs, ["request_id", "turn"]
    )
    return response_events.filter(~is_completed).unionByName(
        completed_events, allowMissingColumns=True
    )


def _with_emitted_events(events: DataFrame) -> DataFrame:
    """Map each logged event or call to the response events it `emits` and the count emitted earlier (`n_before`)."""
    steps, layout = ordered_events(
        events,
        ~step_is(OTHER) | F.col("ends_update"),
        "ts",
        "ends_update",
        *PAYLOAD_COLUMNS,
    )
    items = _with_output_index(with_turns(steps, layout), layout)
    position = F.col("position")
    opens_text = F.col("opens_text")
    rules = {
        "created": F.col("opens_turn") & (position == 0),
        "output_item.added": (step_is(CALL_CHUNK) & F.col("opens_call")) | opens_text,
        "content_part.added": opens_text,
        "function_call_arguments.delta": step_is(CALL_CHUNK)
        & (F.col("call.args") != ""),
        "output_text.delta": step_is(TEXT_CHUNK),
        "content_part.done": step_is(TEXT_FINAL),
        "output_item.done": step_is(*NON_EMPTY_FINAL_STEPS, TOOL_RESULT),
        "completed": F.col("closes_turn")
        & (F.col("slot").isNull() | (position == F.col("n_calls") - 1)),
    }
    items = items.withColumn(
        "emits",
        F.array_compact(F.array(*(F.when(rule, name) for name, rule in rules.items()))),
    )
    text_start = F.when(opens_text, F.col("seq"))
    streaming_epoch = F.when(step_is(CALL_CHUNK), F.col("epoch"))
    items = layout.running(
        items,
        _ORDER_COLUMNS,
        sums={"n_before": F.size("emits")},
        maxima={"text_start": text_start, "streaming_epoch": streaming_epoch},
    )

    def build_item_id(prefix: str, *parts: Column) -> Column:
        return F.concat_ws("_", F.lit(prefix), "request_id", *parts)

    call_start = F.coalesce("first_mention", F.struct(*_ORDER_COLUMNS))
    item_id = F.when(
        F.col("slot").isNotNull(),
        build_item_id("fc", call_start["seq"], call_start["position"]),
    ).when(
        step_is(TEXT_CHUNK, TEXT_FINAL),
        build_item_id("msg", F.coalesce(text_start, "text_start")),
    )
    call_pending = ~step_is(CALL_FINAL) & F.coalesce(
        streaming_epoch, "streaming_epoch"
    ).eqNullSafe(F.col("epoch"))
    return items.filter(F.size("emits") > 0).select(
        "request_id",
        "seq",
        "ts",
        "step",
        "turn",
        "emits",
        "n_before",
        F.when(~step_is(TOOL_RESULT), F.col("output_index")).alias("output_index"),
        F.when(step_is(CALL_CHUNK), F.col("call.args"))
        .when(step_is(TEXT_CHUNK), F.col("content"))
        .alias("delta"),
        F.struct(item_id.alias("id"), *_item_fields()).alias("item"),
        F.when(~call_pending, F.col("next_index")).alias("resume_index"),
    )
