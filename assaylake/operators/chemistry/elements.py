"""Reference data for the chemical elements."""

# The periodic table in order of atomic number, one period per line.
SYMBOLS = """
    H He
    Li Be B C N O F Ne
    Na Mg Al Si P S Cl Ar
    K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe
    Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn
    Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()

# The standard atomic weights in the same order. Elements without one use the mass number of a long-lived isotope.
ATOMIC_WEIGHTS = """
    1.008 4.003
    6.941 9.012 10.812 12.011 14.007 15.999 18.998 20.180
    22.990 24.305 26.982 28.086 30.974 32.067 35.453 39.948
    39.098 40.078 44.956 47.867 50.942 51.996 54.938 55.845 58.933 58.693 63.546 65.39
        69.723 72.61 74.922 78.96 79.904 83.80
    85.468 87.62 88.906 91.224 92.906 95.94 98 101.07 102.906 106.42 107.868 112.412
        114.818 118.711 121.760 127.60 126.904 131.29
    132.905 137.328 138.906 140.116 140.908 144.24 145 150.36 151.964 157.25 158.925 162.50 164.930 167.26 168.934
        173.04 174.967 178.49 180.948 183.84 186.207 190.23 192.217 195.078 196.967 200.59
        204.383 207.2 208.980 209 210 222
    223 226 227 232.038 231.036 238.029 237 244 243 247 247 251 252 257 258 259 262
        267 268 269 270 269 278 281 282 285 286 289 290 293 294 294
""".split()

# Elements that SMILES may write in lower case, as members of aromatic rings.
AROMATIC_SYMBOLS = ["b", "c", "n", "o", "p", "s", "as", "se"]

# The SMILES organic subset (elements allowed without brackets) and the valences used to assign implicit hydrogens.
VALENCES = {
    "B": [3],
    "C": [4],
    "N": [3],
    "O": [2],
    "P": [3, 5],
    "S": [2, 4, 6],
    "F": [1],
    "Cl": [1],
    "Br": [1],
    "I": [1],
}

# The mass of hydrogen in thousandths of a dalton.
HYDROGEN_MILLIMASS = 1008

# The hydrogen count of a bracket atom is a single digit.
MAX_HYDROGENS = 9


def atomic_number_sql(symbol: str) -> str:
    quoted_symbols = ", ".join(f"'{name}'" for name in SYMBOLS)
    return f"array_position(array({quoted_symbols}), {symbol})"


def atomic_weight_sql(atomic_number: str) -> str:
    return f"element_at(array({', '.join(f'{weight}D' for weight in ATOMIC_WEIGHTS)}), int({atomic_number}))"


def isotope_mass_sql(atomic_number: str, mass_number: str) -> str:
    """Return SQL for an isotope's Bethe-Weizsaecker mass (to about 0.01 daltons), or its mass number if unbound."""
    z = f"double({atomic_number})"
    a = f"double({mass_number})"
    # Binding energy in MeV: volume, surface, Coulomb, asymmetry and pairing terms.
    binding_energy = f"""(15.75 * {a} - 17.8 * pow({a}, 2 / 3) - 0.711 * {z} * ({z} - 1) / cbrt({a})
        - 23.7 * pow({a} - 2 * {z}, 2) / {a} + 11.18 * (1 - {z} % 2 - ({a} - {z}) % 2) / sqrt({a}))"""
    # The constants are the hydrogen atom mass, the neutron mass and MeV per dalton.
    return f"if({a} > {z} AND {binding_energy} > 0, 1.007825 * {z} + 1.008665 * ({a} - {z}) - {binding_energy} / 931.494, {a})"
