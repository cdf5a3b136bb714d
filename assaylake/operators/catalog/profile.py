"""Lightweight previews and profiling for a large catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.bits import is_bit_vector

# The HyperLogLog sketch of distinct structures uses 2 ** 14 registers, for a standard error below 1%.
_SKETCH_BITS = 14


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows ordered by `key`. Each task keeps only its local top `n`, avoiding a full sort."""
    return df.orderBy(key).limit(n)


def profile_tranches(compounds: DataFrame, by: str = "tranche_name") -> DataFrame:
    """Compute exact counts, and estimate distinct structures and quantiles with mergeable sketches, in one pass."""
    smiles = F.concat(F.lit("="), "smiles")
    return compounds.groupBy(by).agg(
        F.count("*").alias("n_compounds"),
        F.count_if(is_bit_vector("ecfp")).alias("n_searchable"),
        # The sketch ignores empty strings; the prefix ensures that they are counted.
        F.hll_sketch_estimate(F.hll_sketch_agg(smiles, _SKETCH_BITS)).alias(
            "n_structures"
        ),
        F.percentile_approx("mwt", 0.5).alias("mwt_p50"),
        F.percentile_approx("mwt", 0.95).alias("mwt_p95"),
        F.percentile_approx("logp", 0.5).alias("logp_p50"),
    )
