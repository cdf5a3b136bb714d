"""Circular fingerprints, based on Rogers and Hahn, "Extended-Connectivity Fingerprints" (2010)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.binding import bind_columns
from assaylake.functions.bits import N_BITS
from assaylake.operators.chemistry.graph import bond_key_sql

EMPTY_BOND_COVERAGE_SQL = "transform(atoms, a -> array_repeat(0L, 0))"

# Expand each atom's set of `_covered` bonds by one radius step.
EXPAND_BOND_COVERAGE_SQL = f"""
    transform(atoms, (a, i) -> sort_array(array_distinct(flatten(
        transform(a.links, link -> array_append(_covered[link.other], {bond_key_sql("i", "link.other")}))))))"""

# Up to radius 2, atom degrees determine whether an environment covers new bonds, which avoids tracking bond sets.
# At radius 2, a terminal atom duplicates its neighbour's radius-1 environment, and an atom with only terminal
# neighbours duplicates its own.
_COVERS_NEW_BONDS = {
    1: "_degrees[i] > 0",
    2: "_degrees[i] > 1 AND exists(atoms[i].links, link -> _degrees[link.other] > 1)",
}


@dataclass(frozen=True)
class CircularFingerprint:
    """Featurizer that hashes each atom's environments, up to `radius` bonds away, into `n_bits` bits."""

    radius: int = 2
    n_bits: int = N_BITS

    def __post_init__(self):
        if self.radius < 0 or self.n_bits < 1:
            raise ValueError(
                f"need a radius of at least 0 and at least one bit, got {self}"
            )

    @property
    def name(self) -> str:
        """Featurizer identifier. Fingerprints are comparable only if their featurizer names match."""
        return f"circular-r{self.radius}-{self.n_bits}"

    @property
    def origin(self) -> dict[str, str | int]:
        """Fingerprint column metadata, persisted in Parquet and validated at search time."""
        return {"featurizer": self.name, "n_bits": self.n_bits}

    def apply(self, molecules: DataFrame) -> DataFrame:
        """Replace `atoms` with `n_features` and `bitstring`. Both are null for an invalid structure."""
        with_on_bits = bind_columns(
            self.with_features(molecules),
            n_features="array_size(array_distinct(features))",
            _ones=f"sort_array(array_distinct(transform(features, f -> int(pmod(f, {self.n_bits})))))",
        )
        bit_runs = "transform(_ones, (p, i) -> repeat('0', p - coalesce(get(_ones, i - 1), -1) - 1) || '1')"
        encoded = bind_columns(
            with_on_bits,
            bitstring=f"rpad(array_join({bit_runs}, ''), {self.n_bits}, '0')",
        )
        passthrough_columns = (
            encoded[name] for name in molecules.columns if name != "atoms"
        )
        return encoded.select(*passthrough_columns, "n_features", "bitstring")

    def with_features(self, molecules: DataFrame) -> DataFrame:
        """Add `features`, a 64-bit hash per atom environment, skipping bond sets already seen at a smaller radius."""
        df = bind_columns(
            molecules,
            _labels="transform(atoms, a -> xxhash64(a.symbol, size(a.links), a.n_h, a.charge, a.isotope, a.in_ring))",
            _degrees="transform(atoms, a -> size(a.links))",
        ).withColumn("features", F.col("_labels"))
        track_bonds = self.radius > max(_COVERS_NEW_BONDS)
        if track_bonds:
            df = bind_columns(
                df, _covered=EMPTY_BOND_COVERAGE_SQL, _smaller="array_repeat(0L, 0)"
            )
        for radius in range(1, self.radius + 1):
            # Summing makes the hash independent of neighbour order. The right shift prevents overflow.
            add_neighbour_hash = "(sum, link) -> sum + shiftright(xxhash64(link.bond_code, _labels[link.other]), 16)"
            label = (
                f"xxhash64(_labels[i], aggregate(a.links, 0L, {add_neighbour_hash}))"
            )
            df = bind_columns(df, _labels=f"transform(atoms, (a, i) -> {label})")
            if track_bonds:
                seen_bond_sets = (
                    "concat(_smaller, transform(_covered, cover -> xxhash64(cover)))"
                )
                df = bind_columns(
                    df, _covered=EXPAND_BOND_COVERAGE_SQL, _smaller=seen_bond_sets
                )
            is_new = _COVERS_NEW_BONDS.get(
                radius, "NOT array_contains(_smaller, xxhash64(_covered[i]))"
            )
            df = bind_columns(
                df,
                features=f"concat(features, filter(_labels, (label, i) -> {is_new}))",
            )
        return df


DEFAULT_FINGERPRINT = CircularFingerprint()
