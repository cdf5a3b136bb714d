"""Sequential reference SMILES parser with brute-force ring detection and feature extraction."""

import re
from dataclasses import dataclass, field

from assaylake.operators.chemistry.elements import AROMATIC_SYMBOLS, SYMBOLS, VALENCES

BOND_ORDERS = {"-": 1, "/": 1, "\\": 1, "=": 2, "#": 3, ":": 4}
BRACKET_ATOM_PATTERN = re.compile(
    r"\[(\d*)([A-Za-z][a-z]?)(?:@(?:@|[A-Z]{2}\d+)?)?(H\d?)?(\+\+|--|[+-]\d{0,2})?(?::\d+)?\]",
    re.ASCII,
)


class Invalid(Exception):
    pass


@dataclass
class Molecule:
    atoms: list[dict] = field(default_factory=list)
    bonds: dict[tuple[int, int], dict] = field(default_factory=dict)
    links: list[dict[int, tuple[int, int]]] = field(default_factory=list)

    def bond(self, a: int, b: int, bond_code: int | None, is_closure: bool) -> None:
        pair = (min(a, b), max(a, b))
        require(a != b and pair not in self.bonds)
        self.bonds[pair] = {"bond_code": bond_code, "is_closure": is_closure}
        self.links[a][b] = self.links[b][a] = pair

    def connected_without(self, pair: tuple[int, int]) -> bool:
        visited, frontier = {pair[0]}, [pair[0]]
        while frontier and pair[1] not in visited:
            for neighbor, bond in self.links[frontier.pop()].items():
                if bond != pair and neighbor not in visited:
                    visited.add(neighbor)
                    frontier.append(neighbor)
        return pair[1] in visited


def require(condition: object) -> None:
    if not condition:
        raise Invalid


def read(smiles: str | None) -> Molecule | None:
    molecule = Molecule()
    try:
        for component in (smiles or "").split("."):
            _parse_component(component, molecule)
        _fill_atom_properties(molecule)
    except Invalid:
        return None
    return molecule


def _parse_component(text: str, molecule: Molecule) -> None:
    current_atom = None
    bond_code = None
    branch_stack = []
    open_rings = {}
    at_branch_start = False
    for token in re.findall(r"\[[^\]]*\]|Cl|Br|%[0-9]{2}|.", text, re.DOTALL):
        if token in BOND_ORDERS or token in "()":
            require(
                current_atom is not None
                and bond_code is None
                and not (at_branch_start and token in "()")
            )
            if token == "(":
                branch_stack.append(current_atom)
                at_branch_start = True
            elif token == ")":
                require(branch_stack)
                current_atom = branch_stack.pop()
            else:
                bond_code = BOND_ORDERS[token]
            continue
        if re.fullmatch(r"[0-9]|%[0-9]{2}", token):
            require(current_atom is not None and not at_branch_start)
            ring_label = int(token.lstrip("%"))
            if ring_label in open_rings:
                opening_atom, opening_bond_code = open_rings.pop(ring_label)
                require(bond_code is None or opening_bond_code in (None, bond_code))
                molecule.bond(
                    opening_atom, current_atom, bond_code or opening_bond_code, True
                )
            else:
                open_rings[ring_label] = (current_atom, bond_code)
        else:
            molecule.atoms.append(_parse_atom(token))
            molecule.links.append({})
            if current_atom is not None:
                molecule.bond(current_atom, len(molecule.atoms) - 1, bond_code, False)
            current_atom = len(molecule.atoms) - 1
        bond_code, at_branch_start = None, False
    require(
        current_atom is not None
        and bond_code is None
        and not branch_stack
        and not open_rings
    )


def _parse_atom(token: str) -> dict:
    bracket_match = BRACKET_ATOM_PATTERN.fullmatch(token)
    isotope, element, hydrogens, charge = (
        bracket_match.groups("") if bracket_match else ("", token, None, "")
    )
    require(
        element in SYMBOLS + AROMATIC_SYMBOLS
        and (bracket_match or element.capitalize() in VALENCES)
    )
    return {
        "symbol": element.capitalize(),
        "aromatic": element.islower(),
        "charge": (
            int(charge)
            if charge[1:].isdigit()
            else charge.count("+") - charge.count("-")
        ),
        "isotope": int(isotope or 0),
        "n_h": None if hydrogens is None else int(hydrogens[1:] or len(hydrogens)),
    }


def _fill_atom_properties(molecule: Molecule) -> None:
    for pair, bond in molecule.bonds.items():
        bond["in_ring"] = molecule.connected_without(pair)
        is_aromatic = bond["in_ring"] and all(
            molecule.atoms[atom_index]["aromatic"] for atom_index in pair
        )
        bond["bond_code"] = bond["bond_code"] or (4 if is_aromatic else 1)
    for atom, links in zip(molecule.atoms, molecule.links, strict=True):
        bonds = [molecule.bonds[pair] for pair in links.values()]
        if atom["n_h"] is None:
            bond_order_sum = sum(
                bond["bond_code"] if bond["bond_code"] < 4 else 1 for bond in bonds
            )
            allowed_valences = [
                valence
                for valence in VALENCES[atom["symbol"]]
                if valence >= bond_order_sum
            ]
            require(allowed_valences)
            atom["n_h"] = max(
                allowed_valences[0] - bond_order_sum - atom["aromatic"], 0
            )
        atom.update(degree=len(bonds), in_ring=any(bond["in_ring"] for bond in bonds))


def atom_environments(molecule: Molecule, radius: int = 2) -> set:
    """Return the distinct atom environments up to `radius` as nested tuples, without hashing them."""
    invariant_keys = ("symbol", "degree", "n_h", "charge", "isotope", "in_ring")
    environments = [
        tuple(atom[key] for key in invariant_keys) for atom in molecule.atoms
    ]
    distinct_environments, seen_bond_sets = set(environments), {frozenset()}
    inner_atoms = [{i} for i in range(len(environments))]
    for _ in range(radius):
        environments = [
            (
                center_env,
                tuple(
                    sorted(
                        (molecule.bonds[pair]["bond_code"], environments[neighbor])
                        for neighbor, pair in links.items()
                    )
                ),
            )
            for center_env, links in zip(environments, molecule.links, strict=True)
        ]
        bond_sets = [
            frozenset(pair for i in inner for pair in molecule.links[i].values())
            for inner in inner_atoms
        ]
        distinct_environments |= {
            env
            for env, bond_set in zip(environments, bond_sets)
            if bond_set not in seen_bond_sets
        }
        seen_bond_sets |= set(bond_sets)
        inner_atoms = [
            inner | {neighbor for i in inner for neighbor in molecule.links[i]}
            for inner in inner_atoms
        ]
    return distinct_environments
