"""Rules for aggregating each parameter's national values into one regional value."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from gridloom.catalog import CORE_LAYOUTS, INDEX_COLUMNS
from gridloom.translation.crosswalk import POWER_PLANTS, TECHNOLOGY_CLASSES

REGIONAL_MODES = (1, 2)
REGIONAL_EMISSION = "CO2"


@dataclass(frozen=True)
class Rule:
    """Translation rule for one parameter.

    Attributes:
        aggregate: The aggregation applied to rows that map to the same regional technology and year.
        classes: The crosswalk classes that the parameter is translated for.
        keep_missing: Whether an aggregate of only missing values still overrides the default.
    """

    aggregate: Literal["sum", "mean"]
    classes: tuple[str, ...] = TECHNOLOGY_CLASSES
    keep_missing: bool = True

    def __post_init__(self) -> None:
        if self.aggregate not in ("sum", "mean"):
            raise ValueError(f"aggregate is 'sum' or 'mean', not {self.aggregate!r}")


Rules = Mapping[str, Rule]

# Unit costs and lifetimes are summed over merged technologies by modelling convention. Pass custom
# rules to average them, or see variants.compute_capacity_weighted_costs.
RULES: Rules = {
    "CapacityFactor": Rule("mean", classes=(POWER_PLANTS,), keep_missing=False),
    "CapacityToActivityUnit": Rule("mean"),
    "CapitalCost": Rule("sum"),
    "EmissionActivityRatio": Rule("mean"),
    "FixedCost": Rule("sum"),
    "OperationalLife": Rule("sum"),
    "ResidualCapacity": Rule("sum"),
    "TotalAnnualMaxCapacity": Rule("sum"),
    "VariableCost": Rule("sum"),
}


def select_rules(*param_names: str) -> Rules:
    """Return the default rules for the given parameters."""
    return {name: RULES[name] for name in param_names}


def key_columns(rules: Rules) -> list[str]:
    """Return the columns that uniquely identify a row across the rules' parameter tables."""
    used_columns = {column for name in rules for column in CORE_LAYOUTS[name]}
    return ["param", *(column for column in INDEX_COLUMNS if column in used_columns)]


def params_indexed_by(rules: Rules, column: str) -> list[str]:
    """Return the parameters in ``rules`` whose index includes ``column``."""
    return [name for name in rules if column in CORE_LAYOUTS[name]]
