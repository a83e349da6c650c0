"""Table names and schemas of a model dataset.

On disk, each parameter is a table of index columns followed by ``VALUE``. In Spark, all parameters
share one long-format DataFrame: ``param`` identifies the table, and unused index columns are null.
"""

from collections.abc import Mapping

# Maps each common dimension's CSV header (also its set name) to its DataFrame column name.
DIMENSIONS = {
    "REGION": "region_code",
    "TECHNOLOGY": "technology",
    "FUEL": "fuel",
    "EMISSION": "emission",
    "TIMESLICE": "timeslice",
    "MODE_OF_OPERATION": "op_mode",
    "YEAR": "model_year",
}
INDEX_COLUMNS = tuple(DIMENSIONS.values())
INTEGER_COLUMNS = ("op_mode", "model_year")
PARAMETER_COLUMNS = ("param", *INDEX_COLUMNS, "val")
NATIONAL_KEY = ("country", "param", *INDEX_COLUMNS)

VALUE_HEADING = "VALUE"
SET_NAMES = (*DIMENSIONS, "STORAGE", "SEASON", "DAYTYPE", "DAILYTIMEBRACKET")
FUEL_SET_ALIAS = "COMMODITY"
MODE_SET = "MODE_OF_OPERATION"

INPUT_RATIO = "InputActivityRatio"
OUTPUT_RATIO = "OutputActivityRatio"
ACTIVITY_RATIOS = (INPUT_RATIO, OUTPUT_RATIO)

# Index column headers of the parameters that the jobs use in calculations.
_CORE_HEADINGS = {
    "REGION TECHNOLOGY": "CapacityToActivityUnit OperationalLife",
    "REGION TECHNOLOGY YEAR": (
        "AvailabilityFactor CapitalCost FixedCost ResidualCapacity TotalAnnualMaxCapacity"
    ),
    "REGION TECHNOLOGY TIMESLICE YEAR": "CapacityFactor",
    "REGION TECHNOLOGY MODE_OF_OPERATION YEAR": "VariableCost",
    "REGION TECHNOLOGY EMISSION MODE_OF_OPERATION YEAR": "EmissionActivityRatio",
    "REGION TECHNOLOGY FUEL MODE_OF_OPERATION YEAR": "InputActivityRatio OutputActivityRatio",
    "REGION FUEL YEAR": "SpecifiedAnnualDemand",
    "REGION FUEL TIMESLICE YEAR": "SpecifiedDemandProfile",
    "TIMESLICE YEAR": "YearSplit",
}

# Index column headers of the remaining solver parameters, which the jobs only pass through.
_PASSTHROUGH_HEADINGS = {
    "REGION": "DepreciationMethod DiscountRate",
    "REGION YEAR": "REMinProductionTarget ReserveMargin",
    "REGION TECHNOLOGY": (
        "TotalTechnologyModelPeriodActivityLowerLimit TotalTechnologyModelPeriodActivityUpperLimit"
    ),
    "REGION TECHNOLOGY YEAR": (
        "CapacityOfOneTechnologyUnit RETagTechnology ReserveMarginTagTechnology "
        "TotalAnnualMaxCapacityInvestment TotalAnnualMinCapacity TotalAnnualMinCapacityInvestment "
        "TotalTechnologyAnnualActivityUpperLimit"
    ),
    "REGION TECHNOLOGY STORAGE MODE_OF_OPERATION": "TechnologyFromStorage TechnologyToStorage",
    "REGION FUEL YEAR": "AccumulatedAnnualDemand RETagFuel ReserveMarginTagFuel TradeRoute",
    "REGION EMISSION": "ModelPeriodEmissionLimit ModelPeriodExogenousEmission",
    "REGION EMISSION YEAR": "AnnualEmissionLimit AnnualExogenousEmission EmissionsPenalty",
    "REGION STORAGE": (
        "DiscountRateStorage OperationalLifeStorage StorageLevelStart StorageMaxChargeRate "
        "StorageMaxDischargeRate"
    ),
    "REGION STORAGE YEAR": "CapitalCostStorage MinStorageCharge ResidualStorageCapacity",
    "TIMESLICE DAYTYPE": "Conversionld",
    "TIMESLICE DAILYTIMEBRACKET": "Conversionlh",
    "TIMESLICE SEASON": "Conversionls",
    "DAILYTIMEBRACKET YEAR": "DaySplit",
    "SEASON DAYTYPE YEAR": "DaysInDayType",
}

_HEADING_TO_COLUMN = {**DIMENSIONS, VALUE_HEADING: "val"}
_COLUMN_TO_HEADING = {column: header for header, column in _HEADING_TO_COLUMN.items()}


def column_name(header: str) -> str:
    """Return the DataFrame column name for a CSV header; uncommon dimensions keep their header."""
    return _HEADING_TO_COLUMN.get(header, header)


def column_heading(column: str) -> str:
    """Return the CSV header for a DataFrame column."""
    return _COLUMN_TO_HEADING.get(column, column)


def group_by_index(
    layouts: Mapping[str, tuple[str, ...]],
) -> dict[tuple[str, ...], list[str]]:
    """Group parameter names by their index columns."""
    names_by_index = {}
    for name, index_cols in layouts.items():
        names_by_index.setdefault(index_cols, []).append(name)
    return names_by_index


def _build_layouts(params_by_headers: dict[str, str]) -> dict[str, tuple[str, ...]]:
    return {
        name: tuple(column_name(header) for header in headers.split())
        for headers, param_names in params_by_headers.items()
        for name in param_names.split()
    }


CORE_LAYOUTS = _build_layouts(_CORE_HEADINGS)
LAYOUTS = CORE_LAYOUTS | _build_layouts(_PASSTHROUGH_HEADINGS)
