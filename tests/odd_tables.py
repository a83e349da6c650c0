"""Generators for small input tables covering the edge cases that the schemas allow.

All data is synthetic, and the malformed files and lines are intentional. Values are sampled from
short lists to produce duplicate keys and combinations of unusual codes.
"""

import random
from datetime import UTC, datetime, timedelta

from gridloom.catalog import CORE_LAYOUTS, column_heading

NAN = float("nan")

COUNTRIES = ["AAA", "BBB", "Ñ%1", "_ x"]
NODES = ["AAAXX", "AAANO", "AAASO", "BBBXX", "Ñ%1XX", "_ xXX"]
SOURCES = [
    "PP_1",
    "PP_2",
    "pp_1",
    " PP_1",
    "LEÑA",
    'A,"B"',
    "",
    "X\nY",
    "DEM_HOME",
    "SUP 9",
]
TARGETS = ["GAS", "SUN", "HOMELC", "HOMGAS", "homelc"]
TECHNOLOGIES = [
    *(f"PWR{fuel}{node}01" for fuel in ("GAS", "SUN") for node in NODES[:2]),
    *(f"TRN{a}{b}" for a, b in zip(NODES, NODES[1:])),
    "SUPGASAAAXX",
    "DEMHOMELCAAANO02",
    "MINGASINT",
    "IMPOIL",
    "LNDOATHR",
    'odd, "code" ',
    "",
]
FUELS = [
    "GAS",
    "OIL",
    "GASINT",
    "GASAAAXX",
    "ELCAAAXX01",
    "ELCAAAXX02",
    "H2",
    "NH3",
    "STEAM",
]
YEARS = [2015, 2021, 2022, 2022, 2023, 2024, 2030, 2050, 2055, None]
YEAR_TEXTS = [
    "2021",
    "2022",
    "2022.0",
    " 2023\t",
    "2023.9",
    "2.024e3",
    "2051",
    "",
    "20x",
    "1e12",
]
VALUES = [
    0.0,
    -2.5,
    0.125,
    0.5,
    1.0,
    1.5,
    2.0,
    3.0,
    40.0,
    999999.0,
    2.0**-20,
    2.0**30,
    NAN,
    None,
]
NUMERIC_STRINGS = [
    "0.125",
    "0.135",
    "9.95",
    "1250",
    " 0.456 ",
    "4e-5",
    "1.25e-30",
    "0",
    "-0.3",
    "",
    "nan",
]
CROPS = [
    "OAT Rain-fed High",
    "OAT Irrigation High",
    "OAT  Rainy  Huge",
    "Sweet root Irrigation Low",
    "Ají Rain-fed Low",
    "RYE Irrigation Low",
    "two words",
]

SPEC_ROWS = [
    ("region", "GLOBAL", "Everywhere", "#111111", None, None, None, None, None),
    ("timeslice", "WET", "Wet", None, None, None, None, None, None),
    ("timeslice", "DRY", None, "#222222", None, None, None, None, None),
    ("emission", "NO", "Nitric oxide", "#333333", None, None, None, None, None),
    ("emission", "CO2", "Carbon", "#444444", None, None, None, None, None),
    (
        "end_use",
        "HOM",
        None,
        None,
        ["ELC", "GAS", None, "GAS", "O'L"],
        None,
        None,
        None,
        None,
    ),
    ("end_use", "IND", None, None, ["OIL", "GAS", "elc"], None, None, None, None),
    ("end_use", "NIL", None, None, None, None, None, None, None),
    ("plant", "PWRGAS", "Gas", None, None, "MIN", 2.5, None, None),
    ("plant", "PWRGAS2", "Second gas", None, None, "RNW", 1.0, None, None),
    ("plant", "PWRSUN", "Sun", None, None, "RNW", 0.0, None, None),
    ("plant", "PWRPEA", None, None, None, None, NAN, None, None),
    ("plant", "PWRWAV", None, None, None, "RNW", -1.0, None, None),
    (
        "fuel_role",
        "export",
        None,
        None,
        ["NAP", "GAS", "ELCAAAXX01"],
        None,
        None,
        None,
        None,
    ),
    (
        "fuel_role",
        "import",
        None,
        None,
        ["NAP", "OIL", "OIL", None],
        None,
        None,
        None,
        None,
    ),
    ("fuel_role", "mining", None, None, ["PEA", "TIN"], None, None, None, None),
    ("fuel_role", "barter", None, None, ["TEA"], None, None, None, None),
    ("land_use", "WET", "Marsh", None, None, None, None, 0.837, 0.052),
    ("land_use", "DUN", None, None, None, None, None, NAN, 0.5),
    ("yield_factor", "OAT", None, None, None, None, 1.0, None, None),
    ("yield_factor", "Ají", None, None, None, None, 0.61, None, None),
    ("yield_factor", "Swe", None, None, None, None, None, None, None),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, options, null_probability=0.08):
        return None if self.random() < null_probability else self.choice(options)

    def some(self, options, max_size):
        return [self.maybe(options) for _ in range(self.randint(0, max_size))]

    def moment(self):
        hours = self.maybe([-50, -25, -1, 0, 1, 23, 24], 0.15)
        return (
            None
            if hours is None
            else datetime(2026, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
        )

    def numbered(self, rows):
        """Prepend ascending, non-consecutive IDs to the rows and return them shuffled."""
        rows_with_ids = [(3 * index + 1, *row) for index, row in enumerate(rows)]
        return self.sample(rows_with_ids, len(rows_with_ids))


def _generate_national_row(rng):
    return (
        rng.choice(COUNTRIES[:1] * 3 + COUNTRIES),
        rng.choice([*CORE_LAYOUTS, "Unheard"]),
        rng.maybe(["R"]),
        rng.maybe(SOURCES),
        rng.maybe(SOURCES[:3], 0.5),
        rng.maybe(["CO2", "co2"], 0.5),
        rng.maybe(["WET", "DRY"], 0.5),
        rng.maybe([1, 3], 0.5),
        rng.choice(YEARS),
        rng.choice(VALUES),
        rng.moment(),
    )


def _generate_truncated_demand(rng):
    for year in [2015, 2020, 2020, 2021, 2030, 2040, None]:
        codes = ("R", None, "FADING", None, None, None)
        yield "BBB", "SpecifiedAnnualDemand", *codes, year, rng.uniform(
            1, 2
        ), rng.moment()


def _generate_base_row(rng):
    return (
        rng.choice(
            [*CORE_LAYOUTS, "OutputActivityRatio", "DiscountRate", "Unheard of"]
        ),
        rng.maybe(["GLOBAL"] * 5 + ["OTHER"]),
        rng.maybe(TECHNOLOGIES),
        rng.maybe(FUELS),
        rng.maybe(["CO2", "SO2"]),
        rng.maybe(["S1D1", "S9D9"]),
        rng.maybe(["1", "1.0", "2", "one"]),
        rng.maybe(YEAR_TEXTS),
        rng.choice(VALUES),
    )


def _generate_delivered_file(rng):
    param_name = rng.choice(
        ["CapitalCost", "VariableCost", "OperationalLife", "YearSplit"]
    )
    headers = [column_heading(column) for column in (*CORE_LAYOUTS[param_name], "val")]
    headers += rng.choice([[]] * 6 + [["SOURCE"], ["FUEL", "FUEL"], ["VALUE"]])
    rng.shuffle(headers)
    values_by_header = {
        "YEAR": YEAR_TEXTS,
        "MODE_OF_OPERATION": ["1", "2.0", '"1"', "", "x"],
        "VALUE": ["1.5", " 2 ", "1E-3", ".5", "NaN", "", '"4"', "tbd"],
    }
    codes = ["A", " B ", '"C,D"', '"say ""hi"""', '""', "", "Ñ"]
    lines = [",".join(headers)]
    for _ in range(rng.choice([0, 3, 12])):
        line = ",".join(
            rng.choice(values_by_header.get(header, codes)) for header in headers
        )
        lines.append(
            rng.choice([line] * 8 + ["", lines[0], line + ",", '"' + line, " "])
        )
    newline = rng.choice(["\n", "\r\n"])
    body = (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )
    valid_path = f"d{rng.randint(1, 3)}/{rng.choice(COUNTRIES)}/{param_name}.csv"
    path = rng.choice(
        [valid_path] * 12
        + [
            valid_path.lower(),
            f"x/{valid_path}",
            f"{param_name}.csv",
            valid_path + ".bak",
        ]
    )
    return path, rng.choice([body] * 15 + ["", newline + body]), rng.moment()


def _generate_cluster_rows(rng):
    for country in [*COUNTRIES, "OUT"]:
        for kind in rng.sample(
            ["yield", "evap", "deficit", "precip", "soil"], rng.randint(4, 5)
        ):
            leading_columns = [
                "cluster",
                *["share of scrub"] * (9 if kind == "yield" else 0),
            ]
            header = leading_columns + rng.choices(CROPS, k=7)
            yield country, kind, ",".join(header) + rng.choice(["", "\r"])
            for _ in range(rng.choice([0, 7, 7, 7, 7, 7])):
                cells = rng.choices(
                    NUMERIC_STRINGS, k=len(header) - rng.choice([1, 1, 1, 4])
                )
                cluster = rng.choice(["3", "03", " 5", "10", "123", "x", ""])
                yield country, kind, ",".join([cluster, *cells]) + rng.choice(
                    ["", "\r"]
                )


def _generate_document(rng):
    coordinates = [["GLOBAL", "T", "F", "1", year] for year in ("2022", "2023", None)]
    entries = [
        {
            "c": rng.maybe([*coordinates, ["GLOBAL"], []]),
            "v": rng.choice([1.0, 2.0, NAN, None]),
        }
        for _ in range(6)
    ]
    members = [{"code": code, "descr": None, "color": "#fff"} for code in "AB"]
    model = rng.choice(["atlas", "atlas", "other", "third"])
    if rng.random() < 0.3:
        name = rng.choice(["TECHNOLOGY", "COMMODITY", "EMISSION", "STORAGE", "YEAR"])
        return model, None, name, rng.maybe([rng.some(members, 3)]), None
    scenario = rng.choice(["baseline", "policy", "drought"])
    name = rng.choice(["InputActivityRatio", "OutputActivityRatio", "CapitalCost"])
    return model, scenario, name, None, rng.maybe([rng.some(entries, 4)])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    classes = [
        "PowerPlants",
        "SupplyTechs",
        "FinalTechs",
        "SpecifiedDemand",
        "Refineries",
    ]
    ratios = [0.5, 0.8, 1.0, 1.0, 1.25, 2.0, 0.0, NAN, None]
    codes_by_set = {
        "TECHNOLOGY": TECHNOLOGIES,
        "COMMODITY": FUELS,
        "FUEL": FUELS,
        "YEAR": ["2022", "2023"],
        "EMISSION": ["CO2"],
        "STORAGE": ["VALUE"],
    }
    countries = [
        ("ZZZ", [], "A"),
        ("BBB", [], None),
        ("AAA", ["AAANO", None, "AAAXX", "AAANO"], "A"),
        ("BBB", None, "B"),
        ("Ñ%1", None, "B"),
        ("_ x", ["_ xXX", "AAANO"], "C"),
        ("AAA", ["AAASO"], "D"),
    ]
    return {
        "national_params": rng.numbered(
            [
                *(_generate_national_row(rng) for _ in range(2500)),
                *_generate_truncated_demand(rng),
            ]
        ),
        "national_files": rng.numbered(
            [_generate_delivered_file(rng) for _ in range(40)]
        ),
        "crosswalk": [
            (
                rng.choice([*NODES, "OUTXX", "Q"]),
                rng.choice(classes),
                rng.maybe(TARGETS),
                rng.maybe(
                    [rng.some([*SOURCES, "PP_3", "LENA", "DEM_HOMES2", "GONE"], 5)]
                ),
            )
            for _ in range(120)
        ],
        "base_params": rng.numbered([_generate_base_row(rng) for _ in range(1200)]),
        "base_sets": rng.numbered(
            [
                (
                    set_name,
                    rng.choice(["{}", " {}\t", "{}\r", "VALUE", ""]).format(code),
                )
                for set_name, codes in codes_by_set.items()
                for code in rng.choices(codes, k=len(codes))
            ]
        ),
        "country_nodes": rng.numbered(countries),
        "model_spec": rng.numbered(SPEC_ROWS),
        "transformations": rng.numbered(
            [
                (
                    rng.choice([*(f"CV{i}" for i in range(20)), "SUPGASAAAXX"]),
                    rng.maybe([*FUELS, ""]),
                    rng.choice(ratios),
                    rng.maybe([*FUELS, "NEW", ""]),
                    rng.choice(ratios),
                    rng.maybe(["First", ""], 0.3),
                    rng.maybe([1, 2]),
                )
                for _ in range(45)
            ]
        ),
        "grid_plants": [
            (plant, rng.maybe(["Plant"], 0.3), *rng.choices(ratios, k=3))
            for plant in [
                "PWRGASA1",
                "PWRSUNA2",
                "PWRGASB1",
                "PWRGASD1",
                "PWRGASZ1",
                "PWRG",
                "",
            ]
        ],
        "farm_assets": rng.numbered(
            [
                (
                    rng.choice(["capacity", "cost", "other"]),
                    rng.choice(["OATHR", "OAT HR", "['OATHR']", "LNDOATHR", 'Ají,"x"']),
                    rng.choice(VALUES),
                )
                for _ in range(25)
            ]
        ),
        "cluster_lines": rng.numbered(list(_generate_cluster_rows(rng))),
        "store_docs": rng.numbered([_generate_document(rng) for _ in range(70)]),
        "national_timeslices": rng.numbered(
            [
                (
                    rng.choice([*NODES[:4], "OUTXX"]),
                    rng.maybe(["WET", "DRY", "wet"]),
                    rng.maybe([rng.some([0, 1, 2, 6, 7, 12, 13], 4)]),
                    rng.maybe([0, 1, 7, 19, 30]),
                    rng.maybe([1, 7, 16, 25]),
                )
                for _ in range(40)
            ]
        ),
    }
