"""Parse a SMILES column into molecular graphs.

Each string is exploded into one row per atom or ring label. Two windows compute each token's branch depth and the atom
it attaches to. Tokens are then aggregated back to one row per molecule to pair ring labels and build adjacency lists.
Rows are shuffled once, before the explode; all later steps reuse that partitioning. Each group comes from a single
input row, so duplicate structures cause no skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.binding import bind_columns
from assaylake.functions.loops import position_mask_sql, repeat_until_sql
from assaylake.operators.chemistry.elements import AROMATIC_SYMBOLS, SYMBOLS, VALENCES
from assaylake.operators.scaling.joins import salted_join
from assaylake.operators.scaling.sizing import repartition_for_compute

SINGLE, DOUBLE, TRIPLE, AROMATIC = 1, 2, 3, 4

_BOND_CODES = {
    "-": SINGLE,
    "/": SINGLE,
    "\\": SINGLE,
    "=": DOUBLE,
    "#": TRIPLE,
    ":": AROMATIC,
}

_BOND = r"[-/\\=#:]"
_RING_LABEL = r"(?:[0-9]|%[0-9]{2})"
_CHIRALITY = r"@(?:@|TH[12]|AL[12]|SP[123]|TB[0-9]{1,2}|OH[0-9]{1,2})?"
_CHARGE = r"\+\+|--|[+-][0-9]{0,2}"
_BRACKET_ATOM = rf"\[([0-9]{{0,9}})({'|'.join(SYMBOLS + AROMATIC_SYMBOLS)})(?:{_CHIRALITY})?(H[0-9]?)?({_CHARGE})?(?::[0-9]+)?\]"
_ATOM = rf"(?:Cl|Br|[BCNOPSFIbcnops]|{_BRACKET_ATOM})"
# A token is an atom or a ring label, together with the punctuation before it.
_TOKEN = rf"\)*+(?:(?:\.|\(?{_BOND}?){_ATOM}|{_BOND}?{_RING_LABEL})"
_GRAMMAR = rf"\A{_ATOM}(?:{_TOKEN})*+\)*+\z"


def with_graph(df: DataFrame, key: str, smiles_col: str = "smiles") -> DataFrame:
    """Parse SMILES and add a `valid` flag and an `atoms` array, which is null for an invalid structure.

    Atoms are in SMILES order, with `symbol`, `aromatic`, `charge`, `isotope`, `n_h`, `in_ring` and `links`. `links` is
    the adjacency list, with one entry per bond: the index of the `other` atom, `bond_code`, `is_closure` and `in_ring`.

    Aromaticity is taken as written and stereochemistry is ignored. Rows are repartitioned by `key`.
    """
    molecules = _aggregate_tokens(
        _decode_tokens(_with_anchors(_tokenize_smiles(df, key, smiles_col)))
    )
    return _with_atoms(_with_links(_with_rings(molecules))).select(
        "source.*", "valid", "atoms"
    )


def map_distinct_structures(
    df: DataFrame,
    key: str,
    featurize: Callable[[DataFrame], DataFrame] | None = None,
    smiles_col: str = "smiles",
) -> DataFrame:
    """Add `valid` and the columns that `featurize` derives from `atoms`, processing each distinct SMILES only once.

    Parsing a structure costs far more than shuffling it, and one structure may account for a large fraction of a table.
    """
    molecules = with_graph(df.select(smiles_col).distinct(), smiles_col, smiles_col)
    featurized = (featurize(molecules) if featurize else molecules).drop("atoms")
    joined = salted_join(df, featurized, [smiles_col], [key], "left").fillna(
        {"valid": False}
    )
    return joined.select(*df.columns, *featurized.drop(smiles_col).columns)


def atom_table(molecules: DataFrame, key: str) -> DataFrame:
    """Return one row per explicit atom, indexed from 0."""
    atoms = molecules.select(key, F.posexplode("atoms").alias("atom", "a"))
    degree = F.size("a.links").alias("degree")
    return atoms.select(
        key,
        "atom",
        "a.symbol",
        "a.aromatic",
        "a.charge",
        "a.isotope",
        "a.n_h",
        degree,
        "a.in_ring",
    )


def bond_table(molecules: DataFrame, key: str) -> DataFrame:
    """Return one row per bond, from the lower atom index (`src`) to the higher (`dst`)."""
    adjacency = molecules.select(key, F.posexplode("atoms.links").alias("src", "links"))
    return (
        adjacency.select(key, "src", F.inline("links"))
        .withColumnRenamed("other", "dst")
        .filter("src < dst")
    )


def count_bonds(condition: str) -> Column:
    """Count a molecule's bonds that satisfy `condition`, a SQL predicate on `link`."""
    return F.expr(
        f"array_size(filter(flatten(atoms.links), link -> {condition})) div 2"
    )


def bond_key_sql(src: str, dst: str) -> str:
    """Return SQL for an integer key that identifies the bond between two atom indices, regardless of their order."""
    return f"shiftleft(bigint(least({src}, {dst})), 32) + greatest({src}, {dst})"


def _tokenize_smiles(df: DataFrame, key: str, smiles_col: str) -> DataFrame:
    """Explode SMILES into one row per token. A syntactically invalid string yields one row with a null token."""
    smiles = F.col(smiles_col)
    is_balanced = F.length(F.replace(smiles, F.lit("("))) == F.length(
        F.replace(smiles, F.lit(")"))
    )
    repartitioned = repartition_for_compute(
        df.withColumn("_shard", F.xxhash64(key)), "_shard", whole_waves=True
    )
    # The molecule ID is only used within its task, so it need not be deterministic across task retries.
    tokenized = repartitioned.select(
        F.monotonically_increasing_id().alias("molecule"),
        F.col("_shard").alias("shard"),
        F.struct(*(df[name] for name in df.columns)).alias("source"),
        F.when(
            smiles.rlike(_GRAMMAR) & is_balanced,
            F.regexp_extract_all(smiles, F.lit(_TOKEN), 0),
        ).alias("tokens"),
    )
    return tokenized.select(
        "*", F.posexplode_outer("tokens").alias("place", "token")
    ).selectExpr(
        "molecule", "shard", "if(place > 0, NULL, source) AS source", "place", "token"
    )


def _with_anchors(tokens: DataFrame) -> DataFrame:
    """Add each token's `component` and `anchor`, the index of the atom it attaches to."""
    token_window = Window.partitionBy("molecule", "shard").orderBy("place")
    running_window = token_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tokens = tokens.selectExpr(
        "*",
        "ascii(substring(token, -1)) > ascii('9') AS is_atom",
        "int(contains(token, '(')) AS opens",
        "octet_length(token) - octet_length(replace(token, ')')) AS closes",
        "contains(token, '.') AS after_dot",
    )
    is_atom = F.col("is_atom")
    opens = F.col("opens")
    closes = F.col("closes")
    previous_atom = (
        F.count_if(is_atom).over(running_window) - is_atom.cast("int") - 1
    ).cast("int")
    with_levels = tokens.withColumns(
        {
            "component": F.count_if("after_dot").over(running_window),
            "level": F.sum(opens - closes).over(running_window) - opens,
            "adjacent_atom": F.when(
                F.lag(is_atom).over(token_window) & (closes == 0), previous_atom
            ),
        }
    )
    # After a ring label or a closed branch, forward-fill the anchor from the previous token at the same branch depth.
    level_window = Window.partitionBy("molecule", "shard", "level").orderBy("place")
    anchor = F.max("adjacent_atom").over(
        level_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_levels.withColumn("anchor", F.when(~F.col("after_dot"), anchor))


def _decode_tokens(tokens: DataFrame) -> DataFrame:
    """Parse each token's bond code (`mark`) and its atom or ring label. `stated_h` is null except for bracket atoms."""

    def bracket_group_sql(group: int) -> str:
        return f"if(startswith(body, '['), regexp_extract(body, r'{_BRACKET_ATOM}', {group}), NULL)"

    bond_code = _lookup_sql("substring(token, closes + opens + 1, 1)", _BOND_CODES)
    min_valences, max_valences = (
        {symbol: agg(valences) for symbol, valences in VALENCES.items()}
        for agg in (min, max)
    )
    return (
        tokens.selectExpr(
            "*",
            f"if(octet_length(token) > 1, {bond_code}, NULL) AS mark",
            "substring(token, closes + opens + int(after_dot OR mark IS NOT NULL) + 1) AS body",
        )
        .selectExpr(
            "*",
            f"coalesce(int('0' || {bracket_group_sql(1)}), 0) AS isotope",
            f"coalesce({bracket_group_sql(2)}, body) AS element",
            f"{bracket_group_sql(3)} AS hydrogens",
            f"coalesce({bracket_group_sql(4)}, '') AS signs",
        )
        .selectExpr(
            "*",
            "if(is_atom, NULL, int(replace(body, '%'))) AS label",
            "ascii(element) >= ascii('a') AS aromatic",
            "if(aromatic, chr(ascii(element) - 32) || substring(element, 2), element) AS symbol",
            "if(length(hydrogens) = 2, int(substring(hydrogens, 2)), length(hydrogens)) AS stated_h",
            """CASE WHEN signs IN ('', '+', '++') THEN length(signs)
                WHEN signs IN ('-', '--') THEN -length(signs) ELSE int(signs) END AS charge""",
            f"{_lookup_sql('symbol', min_valences)} AS lowest_valence",
            f"{_lookup_sql('symbol', max_valences)} AS highest_valence",
        )
    )


def _lookup_sql(key: str, mapping: dict[str, int]) -> str:
    return f"get(array{tuple(mapping.values())}, find_in_set({key}, r'{','.join(mapping)}') - 1)"


def _aggregate_tokens(tokens: DataFrame) -> DataFrame:
    """Collect each molecule's atoms into `written` and its ring labels into `ends`, sorted so pairs are adjacent."""
    atom = "struct(place, anchor, mark, symbol, aromatic, charge, isotope, stated_h, lowest_valence, highest_valence)"
    classified = bind_columns(
        tokens,
        nested="level = 0 OR level > 0 AND NOT after_dot",
        atom=f"if(is_atom, {atom}, NULL)",
        ring_end="if(NOT is_atom, struct(component, label, place, anchor, mark), NULL)",
    )
    return classified.groupBy("molecule", "shard").agg(
        F.first("source", ignorenulls=True).alias("source"),
        F.bool_and("nested").alias("nested"),
        F.sort_array(F.collect_list("atom")).alias("written"),
        F.sort_array(F.collect_list("ring_end")).alias("ends"),
    )


def _with_rings(molecules: DataFrame) -> DataFrame:
    """Pair each ring label with its next occurrence. `closures` is null if any branch or pair is invalid.

    The non-closure bonds form a spanning tree. `ring_children` flags the atoms whose parent bond lies on the path
    between the endpoints of a closure, and is therefore in a ring.
    """
    paired = bind_columns(
        molecules,
        parent="written.anchor",
        closures="""
            zip_with(filter(ends, (e, i) -> i % 2 = 0), filter(ends, (e, i) -> i % 2 = 1), (a, b) -> if(
                a.component = b.component AND a.label = b.label AND a.anchor != b.anchor
                    AND coalesce(a.mark = b.mark, true),
                struct(least(a.anchor, b.anchor) AS src, greatest(a.anchor, b.anchor) AS dst,
                       coalesce(a.mark, b.mark) AS mark),
                NULL))""",
    )
    validated = bind_columns(
        paired,
        closures=f"""
            if(nested
                AND forall(closures, c -> c IS NOT NULL AND parent[c.dst] != c.src)
                AND size(array_distinct(transform(closures, c -> {bond_key_sql("c.src", "c.dst")}))) = size(closures),
               closures, NULL)""",
    )
    # A parent always precedes its child, so repeatedly moving the higher endpoint to its parent traverses the ring,
    # ending at the lowest common ancestor.
    ring_path = repeat_until_sql(
        "walk",
        start="struct(c.src AS low, c.dst AS high, array_repeat(0, 0) AS path)",
        step="""struct(
            least(walk.low, parent[walk.high]) AS low,
            greatest(walk.low, parent[walk.high]) AS high,
            array_append(walk.path, walk.high) AS path)""",
        done="walk.low = walk.high",
        most="c.dst",
        finish="walk.path",
    )
    with_paths = bind_columns(
        validated, ring_children=f"flatten(transform(closures, c -> {ring_path}))"
    )
    return bind_columns(
        with_paths, ring_children=position_mask_sql("ring_children", "size(written)")
    )


def _with_links(molecules: DataFrame) -> DataFrame:
    """Add `links`, the adjacency list of each atom.

    Each bond is listed in both directions, then the list is sorted and split by atom. Entries are packed into integers,
    which sort far faster than structs: the atom from bit 34 up, the neighbour from bit 5, the bond code from bit 2, and
    two flag bits. The first atom of a component gets a placeholder entry with code 0, so that every atom is present.
    """

    def pack_entry_sql(
        atom: str, neighbour: str, explicit_code: str, is_closure: int, in_ring: str
    ) -> str:
        implicit_code = f"if(written[{atom}].aromatic AND written[{neighbour}].aromatic, {AROMATIC}, {SINGLE})"
        code_and_flags = f"if({in_ring}, 4 * coalesce({explicit_code}, {implicit_code}) + 1, 4 * coalesce({explicit_code}, {SINGLE})) + {2 * is_closure}"
        return f"shiftleft(bigint({atom}), 34) | coalesce(shiftleft(bigint({neighbour}), 5) | ({code_and_flags}), 0)"

    closure_entry = pack_entry_sql(
        "c.dst", "c.src", "c.mark", is_closure=1, in_ring="true"
    )
    parent_entry = pack_entry_sql(
        "i", "w.anchor", "w.mark", is_closure=0, in_ring="ring_children[i]"
    )
    forward_entries = f"concat(transform(closures, c -> {closure_entry}), transform(written, (w, i) -> {parent_entry}))"
    with_entries = bind_columns(molecules, entries=forward_entries)
    atom = "shiftright(e, 34)"
    neighbour = f"shiftright(e, 5) & {2**29 - 1}"
    bond_bits = "e & 31"
    reverse_entry = f"if({bond_bits} = 0, e, shiftleft({neighbour}, 34) | shiftleft({atom}, 5) | {bond_bits})"
    with_sorted_entries = bind_columns(
        with_entries,
        entries=f"sort_array(concat(entries, transform(entries, e -> {reverse_entry})))",
    )
    with_offsets = bind_columns(
        with_sorted_entries,
        starts="""
            array_append(array_remove(transform(entries, (e, i) ->
                if(i > 0 AND shiftright(e ^ entries[i - 1], 34) = 0, -1, i)), -1), size(entries))""",
    )
    return bind_columns(
        with_offsets,
        links=f"""
            transform(slice(starts, 2, size(written)), (stop, i) -> transform(
                array_remove(slice(entries, starts[i] + 1, stop - starts[i]), shiftleft(bigint(i), 34)),
                e -> struct(int({neighbour}) AS other, int(shiftright({bond_bits}, 2)) AS bond_code,
                            e & 2 = 2 AS is_closure, e & 1 = 1 AS in_ring)))""",
    )


def _with_atoms(molecules: DataFrame) -> DataFrame:
    """Add implicit hydrogens to unbracketed atoms. A molecule is invalid if any of them exceeds its maximum valence."""
    add_bond_order = f"(total, code) -> total + if(code = {AROMATIC}, 1, code)"
    with_valences = bind_columns(
        molecules,
        used=f"transform(links, own -> aggregate(own.bond_code, 0, {add_bond_order}))",
    )
    valence_violations = (
        "filter(written, (w, i) -> used[i] > w.highest_valence AND w.stated_h IS NULL)"
    )
    validated = bind_columns(
        with_valences, valid=f"used IS NOT NULL AND size({valence_violations}) = 0"
    )
    # An element's allowed valences increase in steps of two.
    free_valence = "if(used[i] <= w.lowest_valence, w.lowest_valence - used[i], (w.highest_valence - used[i]) % 2)"
    return bind_columns(
        validated,
        atoms=f"""
            if(valid, transform(written, (w, i) -> struct(
                w.symbol AS symbol, w.aromatic AS aromatic, w.charge AS charge, w.isotope AS isotope,
                coalesce(w.stated_h, greatest({free_valence} - int(w.aromatic), 0)) AS n_h,
                array_contains(links[i].in_ring, true) AS in_ring,
                links[i] AS links)), NULL)""",
    )
