"""Tests for parameter translation against hand-computed expected values."""

import pytest

from gridloom.settings import Settings
from gridloom.translation.figures import translate_parameter
from gridloom.translation.rules import Rule
from gridloom.translation.timeslices import remap_timeslices
from tests.support import assert_rows_equal, create_df, rows

PLANT = "PWRHYDAAAXX01"
BASE_SCHEMA = (
    "param string, technology string, model_year int, val double, position int, "
    "region_code string, timeslice string, emission string, op_mode int"
)
DAY_NIGHT_SETTINGS = Settings(
    seasons={"S1": range(5, 11), "S2": (11, 12, 1, 2, 3, 4)},
    dayparts={"D": (7, 19), "N": (19, 7)},
)


def make_national_row(param, code, val, **overrides):
    codes = {"technology": code, "fuel": code}
    return {
        "country": "AAA",
        "param": param,
        "model_year": 2030,
        "val": val,
        **codes,
        **overrides,
    }


@pytest.fixture
def translate(spark):
    def run_translation(name, records, base=(), mappings=None, **options):
        crosswalk_rows = mappings or [
            ("AAAXX", "PowerPlants", "HYD", ["DAM", "RIVER", "DAM"])
        ]
        national_rows = [
            make_national_row(name, *record[:2], **dict(record[2:]))
            for record in records
        ]
        base_rows = [(name, PLANT, *row, "GLOBAL", "S1D1") for row in base]
        return translate_parameter(
            name,
            create_df(spark, "national_params", national_rows),
            create_df(spark, "crosswalk", crosswalk_rows),
            create_df(spark, BASE_SCHEMA, base_rows),
            **options,
        )

    return run_translation


def test_capacity_factors_are_averaged_and_applied_to_every_timeslice(translate):
    result_df = translate(
        "CapacityFactor", [("DAM", 0.476), ("RIVER", 0.4328), (" DAM", 9.0)]
    )
    assert_rows_equal(
        result_df,
        [("GLOBAL", PLANT, name, 2030, 0.4544) for name in Settings().timeslices],
    )


def test_lifetimes_are_summed_unless_rule_is_overridden(translate):
    records = [("DAM", 40.0), ("RIVER", 40.0)]
    assert rows(translate("OperationalLife", records), "val") == [(80.0,)]
    assert rows(translate("OperationalLife", records, rule=Rule("mean")), "val") == [
        (40.0,)
    ]


def test_values_are_aggregated_across_modes_and_emissions(translate):
    costs_df = translate(
        "VariableCost", [("DAM", 3.0, ("op_mode", 1)), ("DAM", 4.0, ("op_mode", 2))]
    )
    assert rows(costs_df, "op_mode", "val") == [(1, 7.0), (2, 7.0)]
    records = [
        ("DAM", 2.0, ("emission", "CO2e")),
        ("DAM", 10.0, ("emission", "Health")),
    ]
    ratios_df = translate("EmissionActivityRatio", records)
    assert rows(ratios_df, "emission", "op_mode", "val") == [
        ("CO2", 1, 6.0),
        ("CO2", 2, 6.0),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [("CapacityFactor", 5.0), ("CapacityToActivityUnit", None), ("CapitalCost", 0.0)],
)
def test_all_missing_values_keep_or_override_default_by_parameter(
    translate, name, expected
):
    result_df = translate(
        name, [("DAM", None), ("RIVER", float("nan"))], base=[(2030, 5.0, 1)]
    )
    assert rows(result_df, "val") == [(expected,)]


def test_base_rows_are_deduplicated_and_filtered_to_model_years(translate):
    result_df = translate(
        "FixedCost", [], base=[(2030, 1.0, 1), (2030, 2.0, 2), (2051, 3.0, 3)]
    )
    assert rows(result_df, "model_year", "val") == [(2030, 2.0)]


def test_source_value_is_copied_to_each_mapped_node_and_class(translate):
    mappings = [
        ("AAANO", "FinalTechs", "HOMELC", ["DAM"]),
        ("AAASO", "SupplyTechs", "HYD", ["DAM"]),
        ("BBBXX", "PowerPlants", "HYD", ["DAM"]),
    ]
    result_df = translate("ResidualCapacity", [("DAM", 3.0)], mappings=mappings)
    assert rows(result_df, "technology", "val") == [
        ("DEMHOMELCAAANO02", 3.0),
        ("SUPHYDAAASO", 3.0),
    ]


WET = [5, 6, 7, 8, 9, 10]
DRY = [11, 12, 1, 2, 3, 4]
CALENDAR = [
    ("WET_DAY", WET, 7, 19),
    ("WET_NIGHT", WET, 19, 7),
    ("dry day", DRY, 7, 19),
    ("DRY-NIGHT", DRY, 19, 7),
    ("M01", [1], None, None),
]


def collect_remapped_values(spark, records, calendar=CALENDAR, **options) -> dict:
    mappings = [
        ("AAAXX", "PowerPlants", "SUN", ["PV", "ROOF"]),
        ("AAAXX", "SpecifiedDemand", "HOMELC", ["TOWN", "FARM"]),
    ]
    national_df = create_df(spark, "national_params", records)
    crosswalk_df = create_df(spark, "crosswalk", mappings)
    calendars_df = create_df(
        spark, "national_timeslices", [(0, "AAAXX", *entry) for entry in calendar]
    )
    remapped_df = remap_timeslices(national_df, crosswalk_df, calendars_df, **options)
    return dict(rows(remapped_df, "timeslice", "val"))


def test_remapping_preserves_daily_and_seasonal_profile(spark):
    factors = {"WET_DAY": 0.2, "WET_NIGHT": 0.0, "dry day": 0.6, "DRY-NIGHT": 0.0}
    records = [
        make_national_row("CapacityFactor", "PV", val, timeslice=name)
        for name, val in factors.items()
    ]
    records += [
        records[0],
        make_national_row("CapacityFactor", "PV", None, timeslice="WET_DAY"),
    ]
    assert collect_remapped_values(
        spark, records, settings=DAY_NIGHT_SETTINGS
    ) == pytest.approx({"S1D": 0.2, "S1N": 0.0, "S2D": 0.6, "S2N": 0.0})
    # January to June has 120 dry-season days and 61 wet-season days.
    assert collect_remapped_values(spark, records)["S1D2"] == pytest.approx(
        (120 * 0.6 + 61 * 0.2) / 181
    )


def test_timeslice_label_covers_only_distinct_hours_of_its_calendar_entries(spark):
    records = [
        make_national_row("SpecifiedDemandProfile", "TOWN", 0.4, timeslice="VERANO")
    ]
    assert collect_remapped_values(spark, records) == {}
    calendar = [
        ("VERANO", [7, 7, 13, None], 23, 2),
        ("VERANO", [7], None, 7),
        ("VERANO", None, 9, 9),
        ("verano", [], 1, 25),
    ]
    shares = collect_remapped_values(spark, records, calendar)
    assert shares == pytest.approx({"S2D1": 0.4 * 6 / 8, "S2D4": 0.4 * 2 / 8})


def test_demand_shares_are_weighted_by_annual_demand(spark):
    records = [
        make_national_row("SpecifiedDemandProfile", "TOWN", 1.0, timeslice="WET_NIGHT"),
        make_national_row("SpecifiedDemandProfile", "FARM", 1.0, timeslice="M01"),
        make_national_row("SpecifiedAnnualDemand", "TOWN", 6.0),
        make_national_row("SpecifiedAnnualDemand", "FARM", 2.0),
    ]
    assert collect_remapped_values(
        spark, records, settings=DAY_NIGHT_SETTINGS
    ) == pytest.approx({"S1N": 0.75, "S2D": 0.125, "S2N": 0.125})


@pytest.mark.parametrize(
    ("town", "farm", "town_share"),
    [
        ([6.0], [], 1.0),
        ([6.0], [2.0, -4.0], 1.0),
        ([0.0], [None], 0.5),
        ([1.0], [7.0, -1.0], 0.25),
    ],
)
def test_source_without_demand_has_zero_weight_unless_all_lack_demand(
    spark, town, farm, town_share
):
    records = [
        make_national_row("SpecifiedDemandProfile", "TOWN", 1.0, timeslice="WET_NIGHT"),
        make_national_row("SpecifiedDemandProfile", "FARM", 1.0, timeslice="WET_DAY"),
        *(
            make_national_row("SpecifiedAnnualDemand", "TOWN", demand)
            for demand in town
        ),
        *(
            make_national_row("SpecifiedAnnualDemand", "FARM", demand)
            for demand in farm
        ),
    ]
    assert collect_remapped_values(
        spark, records, settings=DAY_NIGHT_SETTINGS
    ) == pytest.approx({"S1N": town_share, "S1D": 1 - town_share})
