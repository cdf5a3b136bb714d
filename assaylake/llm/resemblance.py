"""Exact Jaccard similarity check for near-duplicate texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import iter_text_chunks
from assaylake.llm.hashing import RollingHash
from assaylake.llm.words import shingle_sets
from assaylake.operators.scaling.joins import lookup_join


@dataclass(frozen=True)
class JaccardCriterion:
    """Checks that two sets of word shingles have a Jaccard similarity of at least `threshold`, using integer math."""

    threshold: float
    shingle_words: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"need a threshold above 0 and up to 1, and at least one word per shingle, got {self}"
            )

    def reached[Counts: (np.ndarray, Column)](
        self, intersection_size: Counts, union_size: Counts
    ) -> Counts:
        min_similarity = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    def sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return self.reached(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the node pairs `(a, b)` whose texts, given as `(node, text)`, meet the similarity threshold."""

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hasher = RollingHash()
            for batch in batches:
                is_similar = []
                for rows, _ in iter_text_chunks(batch["a_text"]):
                    shingles_by_side = (
                        shingle_sets(
                            batch[text_column][rows], self.shingle_words, hasher
                        )
                        for text_column in ("a_text", "b_text")
                    )
                    for left, right in zip(*shingles_by_side):
                        intersection_size = len(
                            np.intersect1d(left, right, assume_unique=True)
                        )
                        is_similar.append(
                            self.reached(
                                intersection_size,
                                len(left) + len(right) - intersection_size,
                            )
                        )
                yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

        endpoint_texts = lookup_join(
            texts,
            pairs.withColumn("node", F.explode(F.array("a", "b"))),
            ["node"],
            ["node"],
        )
        text_aggs = (
            F.max(F.when(F.col("node") == F.col(side), F.col("text"))).alias(
                f"{side}_text"
            )
            for side in "ab"
        )
        return (
            endpoint_texts.groupBy("a", "b")
            .agg(*text_aggs)
            .mapInArrow(filter_similar_pairs, "a long, b long")
        )
