"""Forecasting pipeline parameters and their TOML loader."""

import tomllib
from dataclasses import dataclass
from datetime import datetime
from importlib import resources
from pathlib import Path

from curbcast.operators.boosting import SEED
from curbcast.operators.cleaning import CITY_BOUNDS, TripBounds
from curbcast.operators.series import DEMAND, Series
from curbcast.operators.splits import CUTOFF, TEST_MONTHS, TRAIN_MONTHS


@dataclass(frozen=True)
class Parameters:
    """Pipeline configuration. See ``parameters.toml`` for a description of each field."""

    region_count: int = 30
    seed: int = SEED
    zero_fill: int = DEMAND.zero_fill
    train_months: tuple[int, ...] = TRAIN_MONTHS
    test_months: tuple[int, ...] = TEST_MONTHS
    cutoff: datetime = CUTOFF
    bounds: TripBounds = CITY_BOUNDS

    def __post_init__(self) -> None:
        if self.region_count < 1:
            raise ValueError("region_count must be at least 1")
        if set(self.train_months) & set(self.test_months):
            raise ValueError("a month cannot be in both train_months and test_months")
        if not isinstance(self.cutoff, datetime) or self.cutoff.tzinfo:
            raise ValueError("cutoff must be a date and time without a zone")

    @property
    def series(self) -> Series:
        return Series(zero_fill=self.zero_fill)


DEFAULTS = Parameters()


def load_parameters(file: str | Path | None = None) -> Parameters:
    """Load a parameter file, defaulting to the packaged one. Unknown keys raise ``ValueError``."""

    def lists_to_tuples(section: dict) -> dict:
        return {
            name: tuple(v) if isinstance(v, list) else v for name, v in section.items()
        }

    source = Path(file) if file else resources.files("curbcast") / "parameters.toml"
    config = tomllib.loads(source.read_text(encoding="utf-8"))
    try:
        return Parameters(
            bounds=TripBounds(**lists_to_tuples(config.pop("bounds", {}))),
            **lists_to_tuples(config),
        )
    except TypeError as error:
        raise ValueError(f"{file}: {error}") from error
