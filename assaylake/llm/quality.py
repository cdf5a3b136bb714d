"""A quality classifier that ranks documents with a Bradley-Terry model.

Each document labelled good is paired with several labelled bad. The probability of preferring one to the other is the
logistic function of the difference in their raw scores (`QualityModel.merit`). The raw score is linear in the text
features, so the weights are fitted with logistic loss on feature differences. This gives a ranking but no decision
threshold, so the threshold is set to a quantile of the raw scores of the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.buffers import (
    RaggedArray,
    change_mask,
    matrix_from_arrow,
    matrix_to_arrow,
    iter_text_chunks,
)
from assaylake.llm.hashing import RollingHash
from assaylake.llm.words import distinct_shingles, find_words, word_hashes
from assaylake.sources.workspace import materialize

# All features are ratios from 0 to 1 and independent of vocabulary, so they generalize across languages and topics.
FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "line_breaks",
    "short_words",
    "long_words",
    "letterless_words",
    "symbol_endings",
    "clause_endings",
    "stutter",
    "repeated_phrases",
    "brevity",
)

# Minimum score for a document to be accepted.
ACCEPT_THRESHOLD = 0.7

# Bin width of the raw score histogram. Features are bounded, so the number of bins does not grow with the corpus.
_RAW_SCORE_BIN_WIDTH = 1 / 4096

_CLAUSE_PUNCTUATION = ".,;:?"


def text_features(text: Column | str) -> Column:
    """Compute `FEATURES` over the whole text as an array, or null for a text without words."""

    @F.arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = RollingHash()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_features(chunk, hasher)
                    for _, chunk in iter_text_chunks(texts)
                ]
            )

    return extract_features(text)


def _byte_class(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


def _compute_features(texts: RaggedArray, hasher: RollingHash) -> pa.Array:
    is_upper = _byte_class(ascii_uppercase)
    is_clause_punct = _byte_class(_CLAUSE_PUNCTUATION)
    is_letter = is_upper | _byte_class(ascii_lowercase) | (np.arange(256) >= 128)
    is_symbol = _byte_class(punctuation) & ~is_clause_punct
    byte_counts = np.array([np.bincount(row, minlength=256) for row in texts.rows()])

    word_spans = find_words(texts)
    words = word_hashes(texts, word_spans, hasher)
    n_words = words.lengths
    word_lengths = word_spans.stops - word_spans.starts
    first_bytes = texts.values[word_spans.starts]
    last_bytes = texts.values[word_spans.stops - 1]
    n_trigrams = np.maximum(n_words - 2, 1)
    ratios = {
        "capitals": (byte_counts @ is_upper, byte_counts @ is_letter),
        "digits": (byte_counts @ _byte_class(digits), texts.lengths),
        "symbols": (byte_counts @ is_symbol, texts.lengths),
        "line_breaks": (byte_counts[:, 10], byte_counts[:, 10] + n_words),
        "short_words": (
            words.row_sums((word_lengths <= 3) & is_letter[first_bytes]),
            n_words,
        ),
        "long_words": (words.row_sums(word_lengths > 24), n_words),
        "letterless_words": (
            words.row_sums(~is_letter[first_bytes] & ~is_letter[last_bytes]),
            n_words,
        ),
        "symbol_endings": (words.row_sums(is_symbol[last_bytes]), n_words),
        "clause_endings": (words.row_sums(is_clause_punct[last_bytes]), n_words),
        "stutter": (words.row_sums(~change_mask(words.values, words.owners)), n_words),
        "repeated_phrases": (
            n_trigrams - distinct_shingles(words, 3).lengths,
            n_trigrams,
        ),
        "brevity": (1, np.sqrt(n_words)),
    }
    matrix = np.column_stack(
        [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in FEATURES]
    )
    return pc.if_else(n_words > 0, matrix_to_arrow(matrix.astype(np.float32)), None)


def fit_pairwise_ranker(
    positives: np.ndarray, negatives: np.ndarray, l2_penalty: float = 1e-5
) -> np.ndarray:
    """Fit weights that rank each positive above its paired negative, minimizing L2-regularized mean logistic loss."""
    differences = positives - negatives
    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - misrank_prob @ differences / len(differences)
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        # Newton's method, damped while it is far from the optimum.
        decrement = math.sqrt(max(gradient @ step, 0))
        weights -= step / (1 + decrement)
        if decrement < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A linear quality model with a `cutoff` on the raw score.

    `rejected_share` is the fraction of the training corpus below the cutoff, counting only documents with words.
    """

    weights: tuple[float, ...]
    cutoff: float = 0.0
    rejected_share: float = 0.0

    def merit(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    def score(self, features: Column) -> Column:
        """Map the raw score to a score from 0 to 1 that is `ACCEPT_THRESHOLD` at the cutoff. Null features score 0."""
        reject_weight = (1 - ACCEPT_THRESHOLD) * F.exp(
            self.cutoff - self.merit(features)
        )
        return F.coalesce(
            ACCEPT_THRESHOLD / (ACCEPT_THRESHOLD + reject_weight), F.lit(0.0)
        )


def train(
    featurized: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_per_label: int = 20_000,
    pairs_per_document: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Train on `(doc_id, features)` for the whole corpus and `(doc_id, quality)` for a subset, where 1 means good.

    The weights are fitted on at most `sample_per_label` documents per label, each in about `pairs_per_document` pairs.
    The cutoff is the `reject_share` quantile of all raw scores; documents tied at the cutoff are all kept. By default,
    it is the quantile that misclassifies the fewest labelled documents. Labels that are null, not 0 or 1, or
    conflicting are ignored. If either class is missing, all weights are zero and every text with words is accepted.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must be from 0 to 1, got {reject_share}")
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    examples = materialize(
        featurized.select("doc_id", "features")
        .dropna()
        .join(consistent_labels, "doc_id")
    )

    def sample_features(label: int) -> np.ndarray:
        shuffled = examples.filter(F.col("quality") == label).orderBy(
            F.xxhash64("doc_id", "features", F.lit(seed))
        )
        return matrix_from_arrow(
            shuffled.limit(sample_per_label).toArrow()["features"], len(FEATURES)
        )

    positives = sample_features(1)
    negatives = sample_features(0)
    if not len(positives) or not len(negatives):
        return QualityModel((0.0,) * len(FEATURES))
    pair_idx = np.arange(pairs_per_document * max(len(positives), len(negatives)))
    permuted_idx = np.random.default_rng(seed).permutation(pair_idx)
    ranker = QualityModel(
        tuple(
            fit_pairwise_ranker(
                positives[pair_idx % len(positives)],
                negatives[permuted_idx % len(negatives)],
            ).tolist()
        )
    )

    score_bin = F.floor(ranker.merit(F.col("features")) / _RAW_SCORE_BIN_WIDTH).alias(
        "step"
    )
    binned = (
        featurized.select(score_bin)
        .dropna()
        .unionByName(examples.select(score_bin, "quality"), allowMissingColumns=True)
    )
    histogram = binned.groupBy("step").agg(
        F.count_if(F.isnull("quality")),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    columns = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    return QualityModel(ranker.weights, *_choose_quantile(*columns, reject_share))


def _choose_quantile(
    bins: np.ndarray,
    corpus_counts: np.ndarray,
    positive_counts: np.ndarray,
    negative_counts: np.ndarray,
    reject_share: float | None,
) -> tuple[float, float]:
    """Return the cutoff and its quantile. Candidate `i` rejects the first `i` bins of the histogram."""
    quantiles = np.append(0, np.cumsum(corpus_counts)) / corpus_counts.sum()
    lower_bounds = np.append(bins[0] - 1, bins + 1)
    upper_bounds = np.append(bins, bins[-1] + 2)
    if reject_share is None:
        errors = np.append(0, np.cumsum(positive_counts - negative_counts))
        best_candidates = np.flatnonzero(errors == errors.min())
        # A range of cutoffs fits the labels equally well. Its midpoint is the safest for unlabelled documents.
        midpoint = (
            lower_bounds[best_candidates[0]] + upper_bounds[best_candidates[-1]]
        ) / 2
        cutoff_idx = best_candidates[
            np.searchsorted(upper_bounds[best_candidates], midpoint)
        ]
    else:
        cutoff_idx = np.searchsorted(quantiles, reject_share, "right") - 1
        midpoint = (lower_bounds[cutoff_idx] + upper_bounds[cutoff_idx]) / 2
    return float(
        np.clip(midpoint, lower_bounds[cutoff_idx], upper_bounds[cutoff_idx])
        * _RAW_SCORE_BIN_WIDTH
    ), float(quantiles[cutoff_idx])


def score_documents(
    documents: DataFrame, labels: DataFrame, **train_kwargs
) -> DataFrame:
    """Fit a model with `train` and return `(doc_id, score, accepted)` for every row, scoring only its `text`.

    Null, empty and blank texts score 0. Rows with a null or duplicate id are scored like any other, and other columns
    are ignored.
    """
    featurized = _featurize_documents(documents)
    score = train(featurized, labels, **train_kwargs).score(F.col("features"))
    return featurized.select("doc_id", score.alias("score")).withColumn(
        "accepted", F.col("score") >= ACCEPT_THRESHOLD
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, **train_kwargs
) -> DataFrame:
    """Return the rows that `score_documents` accepts, with all columns. Texts are read twice but never shuffled."""
    model = train(_featurize_documents(documents), labels, **train_kwargs)
    return documents.filter(model.score(text_features("text")) >= ACCEPT_THRESHOLD)


def _featurize_documents(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", text_features("text").alias("features"))
    )
