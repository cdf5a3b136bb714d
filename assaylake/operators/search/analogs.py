"""Catalog-wide similarity analysis: similar pairs, compound families, purchasable analogs and diversity selection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from assaylake.functions import bits
from assaylake.operators.scaling.components import connected_components
from assaylake.operators.scaling.groups import top_k
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.search.exact import pack_compounds
from assaylake.operators.search.metrics import Tanimoto
from assaylake.operators.search.neighbours import find_fingerprint_neighbours
from assaylake.operators.search.overlap import find_similar_pairs, find_spanning_pairs
from assaylake.settings import TILE_ROWS
from assaylake.sources.workspace import materialize

CLOSE_ANALOG_THRESHOLD = 0.8


def select_comparable_compounds(compounds: DataFrame, *columns: str) -> DataFrame:
    """Select `zinc_id`, `columns` and `words` for compounds whose fingerprint is valid and has at least one bit set."""
    return pack_compounds(compounds, "zinc_id", *columns).filter(
        bits.popcount("words") > 0
    )


def _distinct_fingerprints(packed: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate fingerprints, keeping the smallest compound ID, so that duplicates do not multiply pairs."""
    fingerprints = packed.groupBy("words", *extra_keys).agg(
        F.min("zinc_id").alias("id"), F.count("*").alias("copies")
    )
    return materialize(fingerprints)


def similar_pairs(
    compounds: DataFrame, threshold: float = CLOSE_ANALOG_THRESHOLD
) -> DataFrame:
    """Return all pairs of distinct fingerprints scoring at least `threshold`, with the compound count of each."""
    fingerprints = _distinct_fingerprints(select_comparable_compounds(compounds))
    compound_counts = fingerprints.select("id", "copies")
    return (
        find_similar_pairs(fingerprints, threshold)
        .join(compound_counts.toDF("left_id", "left_copies"), "left_id")
        .join(compound_counts.toDF("right_id", "right_copies"), "right_id")
        .select("left_id", "right_id", "left_copies", "right_copies", "tanimoto")
    )


def compound_families(
    compounds: DataFrame, threshold: float = CLOSE_ANALOG_THRESHOLD
) -> DataFrame:
    """Assign each compound to a family: its connected component of close analogs, labelled by the smallest ID."""
    packed = materialize(select_comparable_compounds(compounds))
    fingerprints = _distinct_fingerprints(packed)
    components = connected_components(
        find_spanning_pairs(fingerprints, threshold), "a_id", "b_id"
    ).toDF("id", "component")
    labelled = materialize(
        fingerprints.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    families = labelled.groupBy("component").agg(
        F.min("id").alias("family_id"), F.sum("copies").alias("family_size")
    )
    per_fingerprint = salted_join(labelled, families, ["component"], ["id"]).select(
        "words", "family_id", "family_size"
    )
    return salted_join(packed, per_fingerprint, ["words"], ["zinc_id"]).drop("words")


def purchasable_analogs(
    compounds: DataFrame, threshold: float = CLOSE_ANALOG_THRESHOLD
) -> DataFrame:
    """Return the most similar for-sale analog of each withdrawn compound, or nulls if none reaches `threshold`."""
    relevant = compounds.filter(F.col("purchasable").isin("withdrawn", "for-sale"))
    flagged = relevant.withColumn("withdrawn", F.col("purchasable") == "withdrawn")
    packed = materialize(select_comparable_compounds(flagged, "withdrawn", "smiles"))
    fingerprints = _distinct_fingerprints(packed, "withdrawn")
    pairs = find_similar_pairs(fingerprints, threshold, across="withdrawn").toDF(
        "id", "analog_id", "tanimoto"
    )
    best_matches = materialize(
        top_k(pairs, ["id"], [-F.col("tanimoto"), "analog_id"], 1)
    )
    structures = packed.filter("NOT withdrawn").selectExpr(
        "zinc_id AS analog_id", "smiles AS analog_smiles"
    )
    withdrawn_fingerprints = fingerprints.filter("withdrawn").select("id", "words")
    per_fingerprint = salted_join(best_matches, structures, ["analog_id"], ["id"]).join(
        withdrawn_fingerprints, "id"
    )
    withdrawn = packed.filter("withdrawn").select("zinc_id", "words")
    analogs = salted_join(withdrawn, per_fingerprint, ["words"], ["zinc_id"], "left")
    return analogs.select("zinc_id", "analog_id", "analog_smiles", "tanimoto")


def compound_neighbours(
    compounds: DataFrame, k: int = 5, threshold: float = 0.6
) -> DataFrame:
    """Return each compound's `k` approximate nearest neighbours among those scoring at least `threshold`."""
    neighbours = find_fingerprint_neighbours(
        select_comparable_compounds(compounds).toDF("id", "words"), k, threshold
    )
    return neighbours.withColumnRenamed("id", "zinc_id")


def diverse_compounds(compounds: DataFrame, n_picks: int = 20) -> DataFrame:
    """Select a diverse subset with MaxMin picking.

    Start with the smallest ID, then repeatedly pick the compound least similar to its nearest previous pick.

    Each scan of the catalog collects a bounded shortlist of the least similar compounds. Similarity to the picks can
    only increase, so picking from the shortlist is exact while its best entry is within the original cutoff. That
    usually yields several picks per scan.
    """
    spark = compounds.sparkSession
    candidates = materialize(select_comparable_compounds(compounds, "smiles"))
    shortlist_size = TILE_ROWS.of(spark)
    picks: list[dict] = []
    while len(picks) < n_picks:
        remaining = candidates.filter(
            ~F.col("zinc_id").isin([pick["zinc_id"] for pick in picks])
        )
        scored = remaining.withColumn(
            "tanimoto", _max_similarity("words", [pick["words"] for pick in picks])
        )
        shortlist = (
            scored.orderBy("tanimoto", "zinc_id")
            .limit(shortlist_size)
            .toArrow()
            .sort_by("zinc_id")
        )
        if not shortlist.num_rows:
            break
        picks += _pick_from_candidates(
            shortlist,
            n_picks - len(picks),
            complete=shortlist.num_rows < shortlist_size,
        )

    columns = {
        "pick": pa.int32(),
        "zinc_id": pa.string(),
        "smiles": pa.string(),
        "tanimoto": pa.float64(),
    }
    numbered = [
        {**pick, "pick": i, "tanimoto": pick["tanimoto"] if i > 1 else None}
        for i, pick in enumerate(picks, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(numbered, pa.schema(columns)))


def _max_similarity(words_col: str, picked_fingerprints: list[list[int]]) -> Column:
    def max_tanimoto(packed: pa.Array) -> pa.Array:
        return pa.array(
            Tanimoto().against(packed)(pa.array(picked_fingerprints)).max(axis=0)
        )

    return (
        F.arrow_udf(max_tanimoto, DoubleType())(words_col)
        if picked_fingerprints
        else F.lit(0.0)
    )


def _pick_from_candidates(
    shortlist: pa.Table, max_picks: int, complete: bool
) -> list[dict]:
    """Pick from a shortlist sorted by ID, until a compound outside it might be the better choice."""
    ids = shortlist["zinc_id"].to_pylist()
    words = shortlist["words"].combine_chunks()
    max_scores = shortlist["tanimoto"].to_numpy().copy()
    cutoff = max(zip(max_scores, ids))
    score_fn = Tanimoto().against(words)
    picks = []
    for _ in range(min(max_picks, len(ids))):
        best_idx = int(max_scores.argmin())
        if not complete and (max_scores[best_idx], ids[best_idx]) > cutoff:
            break
        picks.append(
            {
                **shortlist.slice(best_idx, 1).to_pylist()[0],
                "tanimoto": float(max_scores[best_idx]),
            }
        )
        max_scores = np.maximum(max_scores, score_fn(words.slice(best_idx, 1))[0])
        max_scores[best_idx] = np.inf
    return picks
