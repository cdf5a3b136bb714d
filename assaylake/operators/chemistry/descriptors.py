"""Molecular weight, additive logP and ring count."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.chemistry.elements import (
    HYDROGEN_MILLIMASS,
    MAX_HYDROGENS,
    SYMBOLS,
)
from assaylake.operators.chemistry.graph import count_bonds


@dataclass(frozen=True)
class AtomTypes:
    """Element masses and logP increments per atom type, stored as integer thousandths so that sums are exact."""

    masses: dict[str, int]
    increments: dict[tuple[str, bool, int], int]

    @classmethod
    def load(cls, atom_types: DataFrame) -> "AtomTypes":
        """Collect a lookup table of `symbol`, `aromatic`, `n_h`, `mass` and `logp_increment` to the driver.

        Only types that SMILES can express are collected, which limits the result to 20 types for each of 118 elements.
        """
        increment = F.round(F.col("logp_increment") * 1000).cast("long")
        is_valid_type = F.col("n_h").between(0, MAX_HYDROGENS) & increment.isNotNull()
        elements = (
            atom_types.filter(f"symbol IN {tuple(SYMBOLS)}")
            .groupBy("symbol")
            .agg(
                F.round(F.max("mass") * 1000).cast("long").alias("mass"),
                F.collect_set(
                    F.when(
                        is_valid_type,
                        F.struct("aromatic", "n_h", increment.alias("increment")),
                    )
                ).alias("types"),
            )
            .collect()
        )
        return cls(
            {
                element.symbol: element.mass
                for element in sorted(elements, key=lambda element: element.mass)
            },
            {
                (element.symbol, t.aromatic, t.n_h): t.increment
                for element in elements
                for t in element.types
            },
        )

    def mass_sql(self, atom: str) -> str:
        """Return SQL for an atom's mass including its hydrogens, which is null for an unknown element."""
        return f"get({_bigint_array_sql(self.masses.values())}, {self._element_sql(atom)}) + {HYDROGEN_MILLIMASS} * {atom}.n_h"

    def increment_sql(self, atom: str) -> str:
        """Return SQL for an atom's logP contribution, which is null for an unknown type."""
        n_hydrogen_counts = MAX_HYDROGENS + 1
        lookup = _bigint_array_sql(
            map(
                self.increments.get,
                product(self.masses, (False, True), range(n_hydrogen_counts)),
            )
        )
        return f"get({lookup}, (2 * ({self._element_sql(atom)}) + int({atom}.aromatic)) * {n_hydrogen_counts} + {atom}.n_h)"

    def _element_sql(self, atom: str) -> str:
        return f"int(array_position(split('{' '.join(self.masses)}', ' '), {atom}.symbol)) - 1"


def _bigint_array_sql(values: Iterable[int | None]) -> str:
    return f"from_json('{json.dumps(list(values))}', 'array<bigint>')"


def with_descriptors(molecules: DataFrame, atom_types: AtomTypes) -> DataFrame:
    """Add `mwt`, `logp` and `ring_count` to a DataFrame with an `atoms` column.

    `mwt` and `logp` are summed over all components and rounded to two decimals, half away from zero. A sum is null if
    any of its terms is missing from `atom_types`. Each ring closure adds exactly one independent ring.
    """

    def sum_and_round(term: str) -> Column:
        return F.expr(
            f"round(aggregate(atoms, 0L, (total, a) -> total + {term}), -1) / 1000"
        )

    return molecules.withColumns(
        {
            "mwt": sum_and_round(atom_types.mass_sql("a")),
            "logp": sum_and_round(atom_types.increment_sql("a")),
            "ring_count": count_bonds("link.is_closure"),
        }
    )
