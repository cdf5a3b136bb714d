"""Sanitize and rewrite the JSON payloads of events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import json
from assaylake.functions.identity import PLACEHOLDER_PREFIX, replace_placeholders
from assaylake.functions.time import epoch_seconds
from assaylake.operators.conversations.events import ordered_events, deduplicate_events
from assaylake.operators.conversations.requests import per_request
from assaylake.operators.scaling.joins import salted_join


def _sanitize_block_array(blocks: Column) -> Column:
    """Return the `block_kind`, sanitized `block_json` and remaining `field_names` of each content block."""

    def filter_fields(fields: Column) -> Column:
        is_text = json.as_string(fields["type"]).eqNullSafe("text")
        text = F.coalesce(fields["text"], F.parse_json(F.lit('""')))
        text_fields = F.create_map(F.lit("type"), fields["type"], F.lit("text"), text)
        kind = (
            F.when(fields.isNull(), "other").when(is_text, "text").otherwise("object")
        )
        allowed_fields = F.when(is_text, text_fields).otherwise(
            F.map_filter(fields, lambda name, _: name != "id")
        )
        return F.struct(kind.alias("kind"), allowed_fields.alias("fields"))

    def serialize_block(block: Column, filtered: Column) -> Column:
        return F.struct(
            filtered["kind"].alias("block_kind"),
            F.coalesce(json.members_to_json(filtered["fields"], block), block).alias(
                "block_json"
            ),
            F.array_join(F.sort_array(F.map_keys(filtered["fields"])), ",").alias(
                "field_names"
            ),
        )

    return F.zip_with(
        blocks,
        F.transform(F.transform(blocks, json.members), filter_fields),
        serialize_block,
    )


def sanitize_tool_results(events: DataFrame) -> DataFrame:
    """Remove fields that a model rejects as input from tool result `blocks`, leaving all other data unchanged.

    Text blocks keep only `type` and `text`, other objects have their top-level `id` removed, and non-object blocks are
    kept verbatim.
    """
    sanitized = _sanitize_block_array(F.col("blocks"))["block_json"]
    return events.withColumn(
        "blocks",
        F.when(F.col("kind") == "tool_result", sanitized).otherwise(F.col("blocks")),
    )


def explode_sanitized_blocks(events: DataFrame) -> DataFrame:
    """Return one row per tool result block, sanitized as in `sanitize_tool_results`."""
    results = deduplicate_events(
        events.filter("kind = 'tool_result' AND size(blocks) > 0"), "blocks"
    )
    blocks = results.select(
        "request_id",
        "seq",
        F.posexplode(_sanitize_block_array(F.col("blocks"))).alias("position", "block"),
    )
    return blocks.select("request_id", "seq", "position", "block.*")


def replace_placeholder_ids(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace each placeholder in `meta_json` with the request's real response id, preserving the rest verbatim."""
    steps, layout = ordered_events(events, F.col("meta_json").isNotNull(), "meta_json")
    joined = layout.join(steps, per_request(requests, "response_id"), "left")
    meta_json = F.col("meta_json")
    joined = joined.withColumn("is_json", json.is_json(meta_json))
    can_replace = F.col("is_json") & F.col("response_id").isNotNull()
    pattern = F.lit(json.string_value_prefix_pattern(PLACEHOLDER_PREFIX))
    replacement = F.regexp_replace(
        json.quote_string(F.col("response_id")), r"[\\$]", r"\\$0"
    )
    replaced = joined.select(
        "request_id",
        "seq",
        F.when(can_replace, F.regexp_replace(meta_json, pattern, replacement))
        .otherwise(meta_json)
        .alias("meta_json"),
        F.when(can_replace, F.regexp_count(meta_json, pattern))
        .otherwise(0)
        .alias("n_replaced"),
        "is_json",
    )
    referenced_id = json.as_string(json.get_member(meta_json, "response", "id"))
    response_ref = F.when(
        F.col("is_json") & json.starts_with_object(meta_json), referenced_id
    )
    return replaced.withColumn("response_ref", response_ref).drop("is_json")


def with_real_response_ids(
    response_events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Replace placeholders in every column of the client-facing events with the request's real response id."""
    real_ids = per_request(requests, F.col("response_id").alias("_real_id"))
    joined = salted_join(response_events, real_ids, ["request_id"], ["out_seq"], "left")
    return joined.select(
        *(
            replace_placeholders(
                F.col(field.name), field.dataType, F.col("_real_id")
            ).alias(field.name)
            for field in response_events.schema
        )
    )


def with_response_objects(response_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request's `real_id` to all events, and the client-facing response object to turn boundary events.

    Boundary events get `response_json`, `created_at` and `n_items`. Items keep the ids from their earlier events, and a
    response without a real id keeps its placeholder.
    """

    def to_json_object(**fields: Column | str) -> Column:
        return F.to_json(
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
            {"ignoreNullFields": "false"},
        )

    def serialize_item(item: Column) -> Column:
        common = {"id": item["id"], "type": item["item_type"]}
        text = F.array(
            F.struct(F.lit("output_text").alias("type"), item["body"].alias("text"))
        )
        return F.when(
            item["item_type"] == "message",
            to_json_object(
                **common, role="assistant", status="completed", content=text
            ),
        ).otherwise(
            to_json_object(
                **common,
                call_id=item["call_id"],
                name=item["name"],
                arguments=item["body"]
            )
        )

    real_ids = per_request(requests, F.col("response_id").alias("real_id"))
    joined = salted_join(response_events, real_ids, ["request_id"], ["out_seq"], "left")
    created_at = epoch_seconds("ts")
    output = F.coalesce("output", F.array())
    envelope = to_json_object(
        id=F.coalesce("real_id", "response_id"),
        created_at=created_at,
        object="response",
        status=F.lit(None).cast("string"),
    )
    items_json = F.array_join(F.transform(output, serialize_item), ",")
    response_json = F.concat(
        F.left(envelope, F.length(envelope) - 1),
        F.lit(',"output":['),
        items_json,
        F.lit("]}"),
    )
    response_cols = {
        "created_at": created_at,
        "n_items": F.size(output).cast("long"),
        "response_json": response_json,
    }
    return joined.withColumns(
        {
            name: F.when(is_turn_boundary(), value)
            for name, value in response_cols.items()
        }
    )


def is_turn_boundary() -> Column:
    return F.col("event_type").isin("response.created", "response.completed")
