"""logP by Wildman and Crippen, "Prediction of Physicochemical Parameters by Atomic Contributions" (1999).

An atom's surroundings are summed up as a short text, `around`: for each heavy neighbour the bond (`-`, `=`, `#` or
`:`) and a letter. Aromatic neighbours are `c`, `n`, `s` or else `a`. The others are `C`, `N`, `O`, `P`, `S`, `F`,
`L` for chlorine, `R` for bromine, `I` or else `X`. For a terminal atom, `_BEYOND` is its neighbour's `around`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from assaylake.functions.binding import bind_columns
from assaylake.operators.chemistry.aromaticity import perceive
from assaylake.operators.chemistry.elements import SYMBOLS

# The published contribution of each atom type to logP.
CONTRIBUTIONS = {
    "C1": 0.1441,
    "C2": 0.0,
    "C3": -0.2035,
    "C4": -0.2051,
    "C5": -0.2783,
    "C6": 0.1551,
    "C7": 0.0017,
    "C8": 0.08452,
    "C9": -0.1444,
    "C10": -0.0516,
    "C11": 0.1193,
    "C12": -0.0967,
    "C13": -0.5443,
    "C14": 0.0,
    "C15": 0.245,
    "C16": 0.198,
    "C17": 0.0,
    "C18": 0.1581,
    "C19": 0.2955,
    "C20": 0.2713,
    "C21": 0.136,
    "C22": 0.4619,
    "C23": 0.5437,
    "C24": 0.1893,
    "C25": -0.8186,
    "C26": 0.264,
    "C27": 0.2148,
    "CS": 0.08129,
    "H1": 0.123,
    "H2": -0.2677,
    "H3": 0.2142,
    "H4": 0.298,
    "HS": 0.1125,
    "N1": -1.019,
    "N2": -0.7096,
    "N3": -1.027,
    "N4": -0.5188,
    "N5": 0.08387,
    "N6": 0.1836,
    "N7": -0.3187,
    "N8": -0.4458,
    "N9": 0.01508,
    "N10": -1.95,
    "N11": -0.3239,
    "N12": -1.119,
    "N13": -0.3396,
    "N14": 0.2887,
    "NS": -0.4806,
    "O1": 0.1552,
    "O2": -0.2893,
    "O3": -0.0684,
    "O4": -0.4195,
    "O5": 0.0335,
    "O6": -0.3339,
    "O7": -1.189,
    "O8": 0.1788,
    "O9": -0.1526,
    "O10": 0.1129,
    "O11": 0.4833,
    "O12": -1.326,
    "OS": -0.1188,
    "F": 0.4202,
    "Cl": 0.6895,
    "Br": 0.8456,
    "I": 0.8857,
    "Hal": -2.996,
    "P": 0.8612,
    "S1": 0.6482,
    "S2": -0.0024,
    "S3": 0.6237,
    "Me1": -0.3808,
    "Me2": -0.0025,
}

_ALKALI_METALS = ("Li", "Na", "K", "Rb", "Cs")
_OTHER_MAIN_GROUP = tuple(
    "Be B Mg Al Si Ca Ga Ge As Se Sr In Sn Sb Te Ba Tl Pb Bi Po".split()
)
_TRANSITION_METALS = tuple(SYMBOLS[20:30] + SYMBOLS[38:48] + SYMBOLS[71:80])

_HAS_AROMATIC_NEIGHBOUR = "around RLIKE '[a-z]'"
_NEIGHBOUR_ENVIRONMENT = "_around[a.links[0].other]"

_SATURATED_CARBON = f"""CASE
    WHEN around RLIKE '^(-C)*$' THEN if(a.n_h >= 2, 'C1', 'C2')
    WHEN a.n_h = 3 AND around = '-c' THEN 'C8'
    WHEN {_HAS_AROMATIC_NEIGHBOUR} THEN elt(a.n_h + 1, 'C12', 'C11', 'C10', 'C9')
    WHEN around RLIKE '[NOPSFLRI]' THEN if(a.n_h >= 2, 'C3', 'C4')
    ELSE 'C27' END"""

_UNSATURATED_CARBON = f"""CASE
    WHEN around RLIKE '=[NOPSFLRIX]' THEN 'C5'
    WHEN contains(around, '=C') AND NOT {_HAS_AROMATIC_NEIGHBOUR} THEN 'C6'
    WHEN contains(around, '#') AND size(a.links) + a.n_h = 2 THEN 'C7'
    WHEN around RLIKE '=[Cc]' THEN 'C26'
    ELSE 'CS' END"""

_AROMATIC_CARBON = """CASE
    WHEN a.n_h = 1 THEN 'C18'
    WHEN size(a.links) < 3 THEN 'CS'
    ELSE CASE regexp_replace(around, ':.', '')
        WHEN '-F' THEN 'C14' WHEN '-L' THEN 'C15' WHEN '-R' THEN 'C16' WHEN '-I' THEN 'C17' WHEN '' THEN 'C19'
        WHEN '-C' THEN 'C21' WHEN '-N' THEN 'C22' WHEN '-O' THEN 'C23' WHEN '-S' THEN 'C24'
        ELSE CASE WHEN around RLIKE '-[PX]' THEN 'C13' WHEN contains(around, '-') THEN 'C20'
                  WHEN around RLIKE '=[CNO]' THEN 'C25' ELSE 'CS' END
    END END"""

_NITROGEN = f"""CASE
    WHEN a.aromatic THEN CASE WHEN a.charge = 0 THEN 'N11' WHEN a.charge > 0 THEN 'N12' ELSE 'NS' END
    WHEN a.charge > 0 AND a.n_h BETWEEN 1 AND 3 THEN 'N10'
    WHEN a.charge > 0 AND (size(a.links) = 4 AND NOT {_HAS_AROMATIC_NEIGHBOUR} OR around IN ('=C=N', '=N=C')
                           OR size(a.links) = 3 AND around RLIKE '=[A-Z]' AND around RLIKE '-[A-Z]') THEN 'N13'
    WHEN a.charge < 0 OR a.charge > 0 AND (contains(around, '#') OR around = '=N=N') THEN 'N14'
    WHEN a.charge > 0 OR size(a.links) = 0 THEN 'NS'
    WHEN contains(around, '#') THEN 'N9'
    WHEN contains(around, '=') THEN if(a.n_h = 1, 'N5', 'N6')
    WHEN size(a.links) + a.n_h != 3 THEN 'NS'
    WHEN {_HAS_AROMATIC_NEIGHBOUR} THEN elt(size(a.links), 'N3', 'N4', 'N8')
    ELSE elt(size(a.links), 'N1', 'N2', 'N7') END"""

_OXYGEN = f"""CASE
    WHEN a.aromatic THEN 'O1'
    WHEN a.n_h IN (1, 2) THEN 'O2'
    WHEN around RLIKE '-[A-Z].*-[A-Z]' THEN 'O3'
    WHEN around RLIKE '-.*-' THEN 'O4'
    WHEN around RLIKE '=[NnO]' OR a.charge < 0 AND around IN ('-N', '-n') THEN 'O5'
    WHEN around IN ('=S', '=s') OR a.charge < 0 AND around IN ('-S', '-s') THEN 'O6'
    WHEN a.charge < 0 AND size(a.links) = 1 THEN if(around = '-C' AND contains({_NEIGHBOUR_ENVIRONMENT}, '=O'), 'O12', 'O7')
    WHEN around = '=c' THEN 'O8'
    WHEN around != '=C' THEN 'OS'
    WHEN {_NEIGHBOUR_ENVIRONMENT} RLIKE '-[Cc]' THEN if({_NEIGHBOUR_ENVIRONMENT} RLIKE '[a-z]', 'O10', 'O9')
    WHEN replace({_NEIGHBOUR_ENVIRONMENT}, '=O') IN ('', '-N', '-O') THEN 'O9'
    WHEN {_NEIGHBOUR_ENVIRONMENT} RLIKE '-.*-' THEN 'O11'
    ELSE 'OS' END"""

_ATOM_TYPE = f"""CASE
    WHEN a.symbol = 'C' THEN CASE
        WHEN a.aromatic THEN {_AROMATIC_CARBON} WHEN size(a.links) + a.n_h = 4 THEN {_SATURATED_CARBON}
        ELSE {_UNSATURATED_CARBON} END
    WHEN a.symbol = 'N' THEN {_NITROGEN}
    WHEN a.symbol = 'O' THEN {_OXYGEN}
    WHEN a.symbol IN ('F', 'Cl', 'Br', 'I') THEN CASE
        WHEN a.charge = 0 THEN a.symbol WHEN a.charge < 0 OR a.symbol = 'I' THEN 'Hal' END
    WHEN a.symbol = 'P' THEN 'P'
    WHEN a.symbol = 'S' THEN CASE
        WHEN a.aromatic THEN 'S3' WHEN a.charge != 0 OR around RLIKE '=[NOPS]' THEN 'S2' ELSE 'S1' END
    WHEN a.symbol = 'H' THEN if(size(a.links) + a.n_h > 0, 'H1', 'HS')
    WHEN a.symbol IN {_ALKALI_METALS} THEN if(a.charge = 1, 'Hal', 'Me1')
    WHEN a.symbol IN {_OTHER_MAIN_GROUP} THEN 'Me1'
    WHEN a.symbol IN {_TRANSITION_METALS} THEN 'Me2' END"""

_HYDROGEN_TYPE = f"""CASE
    WHEN a.n_h = 0 THEN NULL
    WHEN a.symbol = 'C' OR a.symbol = 'H' THEN 'H1'
    WHEN a.symbol = 'N' THEN 'H3'
    WHEN a.symbol != 'O' THEN 'H2'
    WHEN around RLIKE '[Nn]' THEN 'H3'
    WHEN around RLIKE '[OS]' OR around = '-C' AND {_NEIGHBOUR_ENVIRONMENT} RLIKE '=[CcNnOS]' THEN 'H4'
    WHEN around = '-C' AND {_NEIGHBOUR_ENVIRONMENT} RLIKE '[=#]' OR size(a.links) + a.n_h = 1 THEN 'HS'
    ELSE 'H2' END"""


def with_atom_typed_logp(molecules: DataFrame) -> DataFrame:
    """Add `logp`, and `atom_types` with each heavy atom's `type` and that of its hydrogens.

    Aromaticity is perceived first, so spelling does not matter. An element without a published type adds nothing.
    """
    letters = bind_columns(
        perceive(
            molecules.selectExpr("*", "atoms AS _as_written"), keep_isotopes=False
        ),
        _letters="""transform(atoms, a -> if(a.aromatic,
            CASE a.symbol WHEN 'C' THEN 'c' WHEN 'N' THEN 'n' WHEN 'S' THEN 's' ELSE 'a' END,
            CASE a.symbol WHEN 'C' THEN 'C' WHEN 'O' THEN 'O' WHEN 'N' THEN 'N' WHEN 'F' THEN 'F' WHEN 'S' THEN 'S'
                WHEN 'Cl' THEN 'L' WHEN 'Br' THEN 'R' WHEN 'P' THEN 'P' WHEN 'I' THEN 'I' ELSE 'X' END))""",
    )
    # No rule looks at the surroundings of an aromatic CH or of an aromatic nitrogen.
    surroundings = bind_columns(
        letters,
        _around="""transform(atoms, a -> if(a.aromatic AND (a.n_h = 1 AND a.symbol = 'C' OR a.symbol = 'N'), NULL,
            aggregate(a.links, '', (text, link) ->
                concat(text, elt(link.bond_code, '-', '=', '#', ':'), _letters[link.other]))))""",
    )
    types = f"struct({_ATOM_TYPE} AS type, {_HYDROGEN_TYPE} AS h_type, a.n_h AS n_h)"
    of_hydrogens = _contribution_sql(_HYDROGEN_TYPE, ("H1", "H2", "H3", "H4", "HS"))
    share = f"{_contribution_sql(_ATOM_TYPE, CONTRIBUTIONS)} + a.n_h * {of_hydrogens}"
    # The sum does not go through `atom_types`, so that list is built only for callers that read it.
    summed = bind_columns(
        surroundings,
        atom_types=f"zip_with(atoms, _around, (a, around) -> {types})",
        logp=f"aggregate(zip_with(atoms, _around, (a, around) -> {share}), 0L, (total, own) -> total + own) / 100000",
    )
    return summed.withColumn("atoms", summed["_as_written"]).drop(
        "_as_written", "_letters", "_around"
    )


def _contribution_sql(atom_type: str, among: Iterable[str]) -> str:
    """A type's contribution in whole hundred-thousandths, so the order in which atoms are summed cannot matter."""
    table = ", ".join(
        f"'{name}', {round(CONTRIBUTIONS[name] * 100_000)}L" for name in among
    )
    return f"coalesce(map({table})[{atom_type}], 0)"
