"""Synthetic test documents and pure-Python reference implementations of the text operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.conftest import NO_BROADCAST_CONF, SPLIT_GROUPS_CONF
from tests.rows import make_df

# Force small tables through the skew-handling code paths and make groups span Arrow batches.
SMALL_LIMITS_CONF = {
    **SPLIT_GROUPS_CONF,
    **NO_BROADCAST_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
}

# The operators' own column names, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "key_id key_tag row spans runs node digest component size sources rows length start offset lot score features "
    "shard group slot rank vector host blocks n_tokens token_tree fingerprint kept count"
).split()


def make_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    stopwords = "the of and to in a is".split()
    syllables = "ka lo mi ré tu sen bra do ül fi nor pe".split()
    words = (
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def mutate_words(text: str, n_changes: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_changes):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame from `rows`, adding a literal column for each name in `CONFLICTING_COLUMNS`."""
    return make_df(spark, schema, rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_components(texts: list[str | None], threshold: str) -> list[int]:
    """Label each text with the lowest index in its connected component of near-duplicates."""
    shingle_sets, labels, min_jaccard = (
        [shingles(text) for text in texts],
        list(range(len(texts))),
        Fraction(threshold),
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    spans_per_text = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[data[start : start + min_bytes]] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        spans_per_text.append(
            [match.span() for match in re.finditer(b"x+", repeat_mask)]
        )
    return spans_per_text


def segments_outside_spans(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [
        text.encode()[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
    ]
