"""Mixing sources to target weights, where a document may belong to several sources.

Word counts are aggregated by pattern, the set of sources a document belongs to. A min-cost flow allocates each
pattern's words to the source quotas, keeping repetition as low and as even as possible. Each pattern's documents are
then put in a seeded order that repeats on every pass, and its sources are assigned consecutive ranges of word offsets.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assaylake.llm.flow import Pattern, Source, allocate_capped_shares, min_cost_flow
from assaylake.llm.keys import KEY_COLUMNS, wrap_with_row_key, row_key
from assaylake.llm.words import word_count
from assaylake.operators.scaling.blocks import with_global_running_counts
from assaylake.settings import BROADCAST_ROWS
from assaylake.sources.workspace import materialize

type Weights = Mapping[Source, float] | Callable[
    [Mapping[Source, int]], Mapping[Source, float]
]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. `sources` is `(source, source_size, target)` and is small enough to broadcast."""

    sources: DataFrame
    _documents: DataFrame
    _picks: DataFrame

    def picks(self) -> DataFrame:
        """Return `(doc_id, sources, size, drawn_for)` per input row. `drawn_for` lists one source per sampled copy."""
        return self._picks.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "rows"))
        ).select("doc_id", "sources", "size", "drawn_for")

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, as many times as it is sampled."""
        sampled_keys = self._picks.select(*KEY_COLUMNS, F.explode("drawn_for"))
        return self._documents.join(sampled_keys.hint("merge"), KEY_COLUMNS).select(
            "row.*"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus word count from `(doc_id, text, source)`.

    `source` is one name or an array of names. `weights` maps sources to weights, or computes that mapping from their
    sizes; a source without a weight is not sampled. No document is sampled more than `max_passes` times, so each target
    is capped at that multiple of its source's size and the excess is redistributed. Overlapping sources may still fall
    short of their combined target. Documents are sampled whole, so a source can deviate from its allocated flow by at
    most one document per pattern.

    Null is a valid source, and a null array maps to it. Documents without words or with an empty array are never
    sampled. Rows equal in all three columns are each counted and are sampled together. Ids may be null or duplicated.
    The result depends on the seed and not on the partitioning. Raises `ValueError` if the number of patterns exceeds
    `spark.assaylake.broadcastRows`.
    """
    if max_passes < 1 or budget_share < 0:
        raise ValueError("max_passes must be at least 1, and budget_share at least 0")
    spark = documents.sparkSession
    sources = _source_pattern(documents)
    doc_sizes = documents.select(
        *row_key("doc_id", "text", F.to_json(sources)),
        "doc_id",
        sources.alias("sources"),
        word_count("text").alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    n_words = F.col("size") * F.col("rows")
    pattern_sizes = _pattern_sizes(doc_sizes, n_words)

    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    caps = {source: max_passes * size for source, size in source_sizes.items()}
    budget = budget_share * sum(pattern_sizes.values())
    targets = allocate_capped_shares(
        budget, weights(source_sizes) if callable(weights) else weights, caps
    )
    flows = min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )

    pattern_offsets = accumulate(pattern_sizes.values(), initial=0)
    source_ranges = spark.createDataFrame(
        [
            (
                list(pattern),
                offset,
                size,
                list(zip(flows[pattern], accumulate(flows[pattern].values()))),
            )
            for (pattern, size), offset in zip(pattern_sizes.items(), pattern_offsets)
        ],
        "sources array<string>, origin long, tape long, stretches array<struct<source: string, stop: long>>",
    )
    with_sort_key = doc_sizes.withColumn("lot", F.xxhash64(*KEY_COLUMNS, F.lit(seed)))
    with_offsets, _ = with_global_running_counts(
        with_sort_key, ["sources", "lot", *KEY_COLUMNS], {"before": n_words}
    )
    # Assign each copy of a document to the source whose range contains its midpoint.
    midpoint = F.col("before") - F.col("origin") + F.shiftright(n_words, 1)
    sources_per_pass = (
        _source_at(midpoint + pass_idx * F.col("tape"))
        for pass_idx in range(max_passes)
    )
    assignments = with_offsets.join(F.broadcast(source_ranges), "sources").select(
        *doc_sizes.columns, F.concat(*sources_per_pass).alias("drawn_for")
    )
    summary = [(source, size, targets[source]) for source, size in source_sizes.items()]
    return MixPlan(
        spark.createDataFrame(
            summary, "source string, source_size long, target double"
        ),
        wrap_with_row_key(documents, "doc_id", "text", F.to_json(sources)),
        assignments,
    )


def _source_at(position: Column) -> Column:
    """Return a one-element array with the source whose range contains `position`.

    The array is empty if `position` is past the last range or the document has no words.
    """
    remaining_ranges = F.filter(
        "stretches",
        lambda source_range: (source_range["stop"] > position) & (F.col("size") > 0),
    )
    return F.slice(remaining_ranges["source"], 1, 1)


def _source_pattern(documents: DataFrame) -> Column:
    if isinstance(documents.select("source").schema[0].dataType, ArrayType):
        names = F.coalesce(
            F.col("source").cast("array<string>"), F.array(F.lit(None).cast("string"))
        )
        return F.sort_array(F.array_distinct(names))
    return F.array(F.col("source").cast("string"))


def _pattern_sizes(doc_sizes: DataFrame, n_words: Column) -> dict[Pattern, int]:
    """Return the total word count of each pattern, with patterns in Spark's sort order."""
    max_patterns = BROADCAST_ROWS.of(doc_sizes.sparkSession)
    totals = (
        doc_sizes.groupBy("sources")
        .agg(F.sum(n_words))
        .orderBy("sources")
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"more than {max_patterns} combinations of sources; merge sources or raise {BROADCAST_ROWS.key}"
        )
    return {tuple(pattern): size for pattern, size in totals}
