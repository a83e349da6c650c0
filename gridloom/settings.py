"""Model calendar and scalar settings shared by all jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


def _default_seasons() -> dict[str, Sequence[int]]:
    return {"S1": (1, 2, 3, 4, 5, 6), "S2": (7, 8, 9, 10, 11, 12)}


def _default_dayparts() -> dict[str, Sequence[int]]:
    return {"D1": (1, 7), "D2": (7, 13), "D3": (13, 19), "D4": (19, 25)}


@dataclass(frozen=True)
class Settings:
    """Settings of a regional model.

    Attributes:
        years: Years to generate model structure for; need not be contiguous.
        seasons: Months of each season.
        dayparts: Start hour (inclusive) and end hour (exclusive) of each daypart, 1-based.
        region: Region code of every generated or translated row.
        retirement_years: Number of years over which existing farm capacity is retired.
        groundwater_share: Fraction of the excess water on cropland that recharges groundwater.
    """

    years: Sequence[int] = tuple(range(2022, 2051))
    seasons: Mapping[str, Sequence[int]] = field(default_factory=_default_seasons)
    dayparts: Mapping[str, Sequence[int]] = field(default_factory=_default_dayparts)
    region: str = "GLOBAL"
    retirement_years: int = 10
    groundwater_share: float = 0.051

    def __post_init__(self) -> None:
        if not (self.years and self.seasons and self.dayparts):
            raise ValueError(
                "a model needs at least one year, one season and one daypart"
            )
        if len(set(self.years)) != len(self.years):
            raise ValueError("a year is listed twice")
        if self.retirement_years <= 0:
            raise ValueError("retirement_years must be positive")

    @property
    def first_year(self) -> int:
        return min(self.years)

    @property
    def last_year(self) -> int:
        return max(self.years)

    @property
    def horizon(self) -> range:
        """Inclusive range from the first to the last year. Translation filters to this range."""
        return range(self.first_year, self.last_year + 1)

    @property
    def timeslices(self) -> list[str]:
        """Labels for every season and daypart combination, such as ``S2D3``."""
        return [
            season + daypart for season in self.seasons for daypart in self.dayparts
        ]


DEFAULT_SETTINGS = Settings()
