"""Exact nearest-neighbour search by fingerprint or structure, and pairwise similarity scoring."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import bits
from assaylake.operators.chemistry.fingerprint import (
    DEFAULT_FINGERPRINT,
    CircularFingerprint,
)
from assaylake.operators.chemistry.graph import map_distinct_structures, with_graph
from assaylake.operators.chemistry.morgan import MORGAN_FINGERPRINT
from assaylake.operators.chemistry.screening import invalid_smiles_message
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.search.matching import Matcher
from assaylake.operators.search.metrics import BitCosine, BitMetric, Hamming, Tanimoto
from assaylake.settings import CELL_ROWS
from assaylake.sources.workspace import materialize

DEFAULT_NUM_RESULTS = 5
HIT_COLUMNS = ["zinc_id", "smiles", "mwt", "logp", "purchasable"]


class FingerprintMetric(NamedTuple):
    """A fingerprint metric, implemented as a kernel for scans and as a column expression for pairwise scoring."""

    kernel: type[BitMetric]
    expression: Callable[[str, str, int], Column]
    lower_is_closer: bool


# Keyed by output column name.
FINGERPRINT_METRICS = {
    "distance": FingerprintMetric(Hamming, bits.hamming, True),
    "tanimoto": FingerprintMetric(Tanimoto, bits.tanimoto, False),
    "cosine": FingerprintMetric(BitCosine, bits.cosine, False),
}


def parse_bitstring_queries(
    spark: SparkSession, queries: DataFrame | str, num_results: int, n_bits: int
) -> DataFrame:
    """Parse a bitstring or a table of them into `(query_id, k, words, error)`. Either `words` or `error` is null."""
    return _normalize_queries(spark, queries, "bitstring", num_results).select(
        "query_id",
        "k",
        bits.bitstring_to_words("bitstring", n_bits).alias("words"),
        bits.bitstring_error("bitstring", n_bits).alias("error"),
    )


def parse_structure_queries(
    spark: SparkSession,
    queries: DataFrame | str,
    num_results: int,
    featurizer: CircularFingerprint,
) -> DataFrame:
    """Parse a SMILES or a table of them into `(query_id, k, words, error)`. Either `words` or `error` is null."""
    fingerprinted = featurizer.apply(
        with_graph(
            _normalize_queries(spark, queries, "smiles", num_results), "query_id"
        )
    )
    words = bits.bitstring_to_words("bitstring", featurizer.n_bits)
    error = F.when(~F.col("valid"), invalid_smiles_message("smiles"))
    return materialize(
        fingerprinted.select(
            "query_id", "k", words.alias("words"), error.alias("error")
        )
    )


def _normalize_queries(
    spark: SparkSession, queries: DataFrame | str, query_col: str, num_results: int
) -> DataFrame:
    """Return `query_id`, `query_col` and `k`, dropping null queries. `k` defaults to `num_results` if a row has none."""
    if isinstance(queries, str):
        queries = spark.sql(
            f"SELECT 0L AS query_id, :text AS {query_col}", {"text": queries}
        )
    per_query_k = (
        F.col("num_results") if "num_results" in queries.columns else F.lit(None)
    )
    k = F.coalesce(per_query_k, F.lit(num_results)).alias("k")
    return queries.filter(F.col(query_col).isNotNull()).select("query_id", query_col, k)


def pack_compounds(
    compounds: DataFrame, *columns: str, n_bits: int = bits.N_BITS
) -> DataFrame:
    """Select `columns` and the packed fingerprint `words` for compounds whose `ecfp` is a valid bit vector.

    `ecfp` is not required if the table already has `words`.
    """
    words = (
        F.col("words")
        if "words" in compounds.columns
        else bits.vector_to_words("ecfp", n_bits)
    )
    return compounds.select(*columns, words.alias("words")).filter("words IS NOT NULL")


def with_packed_fingerprint(
    df: DataFrame, key: str, featurizer: CircularFingerprint = DEFAULT_FINGERPRINT
) -> DataFrame:
    """Add `words`, the packed fingerprint of `smiles`, which is null for an invalid structure."""
    words = bits.bitstring_to_words("bitstring", featurizer.n_bits).alias("words")
    packed = map_distinct_structures(
        df,
        key,
        lambda molecules: featurizer.apply(molecules).select("smiles", "valid", words),
    )
    return packed.drop("valid").withMetadata("words", featurizer.origin)


def find_nearest_compounds(
    queries: DataFrame,
    catalog: DataFrame,
    score: str = "distance",
    n_bits: int = bits.N_BITS,
) -> DataFrame:
    """Return the `k` nearest catalog rows for each query `(query_id, words, k)`.

    The catalog must have a `words` column. Ties are broken by the smaller ID.
    """
    if score not in FINGERPRINT_METRICS:
        raise ValueError(
            f"score must be one of {list(FINGERPRINT_METRICS)}, got {score!r}"
        )
    hits = Matcher(
        FINGERPRINT_METRICS[score].kernel(n_bits),
        "query_id",
        "zinc_id",
        tile_rows=CELL_ROWS,
    ).best(
        queries.filter("words IS NOT NULL").select(
            "query_id", "k", F.col("words").alias("query")
        ),
        catalog.filter("words IS NOT NULL").select(
            *HIT_COLUMNS, F.col("words").alias("item")
        ),
        "k",
    )
    score_expr = F.col("score").cast("int" if score == "distance" else "double")
    return hits.select("query_id", "rank", *HIT_COLUMNS, score_expr.alias(score))


def search_by_bitstring(
    queries: DataFrame | str,
    compounds: DataFrame,
    num_results: int = DEFAULT_NUM_RESULTS,
    score: str = "distance",
    n_bits: int = bits.N_BITS,
) -> DataFrame:
    """Search the stored `ecfp` for one bitstring, or for a table of `query_id`, `bitstring` and `num_results`.

    A malformed query yields one row of rank 0 with an `error`, and does not affect other queries.
    """
    queries = parse_bitstring_queries(
        compounds.sparkSession, queries, num_results, n_bits
    )
    catalog = pack_compounds(compounds, *HIT_COLUMNS, n_bits=n_bits)
    return append_rejected_queries(
        find_nearest_compounds(queries, catalog, score, n_bits), queries
    )


def search_by_structure(
    queries: DataFrame | str,
    compounds: DataFrame,
    num_results: int = DEFAULT_NUM_RESULTS,
    score: str = "distance",
    featurizer: CircularFingerprint = DEFAULT_FINGERPRINT,
) -> DataFrame:
    """Search for one SMILES, or for a table of `query_id`, `smiles` and `num_results`.

    Queries and compounds are both fingerprinted with `featurizer`. A stored `ecfp` is ignored because it may come from
    a different featurizer. An invalid query yields one row of rank 0 with an `error`; invalid compounds are skipped.
    """
    queries = parse_structure_queries(
        compounds.sparkSession, queries, num_results, featurizer
    )
    catalog = with_packed_fingerprint(
        compounds.select(*HIT_COLUMNS), "zinc_id", featurizer
    )
    return append_rejected_queries(
        find_nearest_compounds(queries, catalog, score, featurizer.n_bits), queries
    )


def append_rejected_queries(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Add a row of rank 0 for each query that has an `error`."""
    rejected = queries.filter("error IS NOT NULL").select(
        "query_id", F.lit(0).alias("rank"), "error"
    )
    return hits.unionByName(rejected, allowMissingColumns=True)


def pair_similarity(
    pairs: DataFrame, compounds: DataFrame, key: str, left_col: str, right_col: str
) -> DataFrame:
    """Add `hamming`, `tanimoto` and `cosine` between the compounds identified by `left_col` and `right_col`.

    The scores are null if either compound is unknown or has no valid fingerprint.
    """
    compound_ids = pairs.select(
        F.explode(F.array(left_col, right_col)).alias("zinc_id")
    ).distinct()
    fingerprints = materialize(
        pack_compounds(compounds, "zinc_id").join(compound_ids, "zinc_id", "left_semi")
    )
    return _with_pair_fingerprints(
        pairs, fingerprints, key, left_col, right_col
    ).select(
        *pairs.columns,
        bits.hamming("_left", "_right").alias("hamming"),
        bits.tanimoto("_left", "_right").alias("tanimoto"),
        bits.cosine("_left", "_right").alias("cosine"),
    )


def compare_structures(
    spark: SparkSession,
    pairs: DataFrame | tuple[str, str],
    featurizer: CircularFingerprint = MORGAN_FINGERPRINT,
) -> DataFrame:
    """Return `(record_id, hamming, tanimoto, error)` for two SMILES, or for rows `(record_id, smiles, other_smiles)`.

    A pair with an invalid structure gets null scores and an `error` identifying the first invalid SMILES.
    """
    if isinstance(pairs, tuple):
        pairs = spark.createDataFrame(
            [(0, *pairs)], "record_id long, smiles string, other_smiles string"
        )
    structures = pairs.select(
        F.explode(F.array("smiles", "other_smiles")).alias("smiles")
    ).distinct()
    words = bits.bitstring_to_words("bitstring", featurizer.n_bits).alias("words")
    fingerprints = materialize(
        featurizer.apply(with_graph(structures, "smiles")).select("smiles", words)
    )
    error = F.when(F.isnull("_left"), invalid_smiles_message("smiles"))
    return _with_pair_fingerprints(
        pairs, fingerprints, "record_id", "smiles", "other_smiles"
    ).select(
        "record_id",
        bits.hamming("_left", "_right", featurizer.n_bits).alias("hamming"),
        bits.tanimoto("_left", "_right", featurizer.n_bits).alias("tanimoto"),
        error.when(F.isnull("_right"), invalid_smiles_message("other_smiles")).alias(
            "error"
        ),
    )


def _with_pair_fingerprints(
    pairs: DataFrame, fingerprints: DataFrame, key: str, left_col: str, right_col: str
) -> DataFrame:
    """Add `_left` and `_right` by joining each side of the pair to the two-column lookup table `fingerprints`."""
    for join_key, words_col in ((left_col, "_left"), (right_col, "_right")):
        pairs = salted_join(
            pairs, fingerprints.toDF(join_key, words_col), [join_key], [key], "left"
        )
    return pairs
