"""Shared job defaults and per-series model settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import date, time, timedelta
from statistics import NormalDist
from typing import NamedTuple

# Default as-of date for ad hoc runs from Python. The CLI always requires an explicit date.
DEFAULT_AS_OF = date(2025, 6, 30)

# Origin date for the restaurant chain's growth trend.
HISTORY_START = date(2023, 7, 1)

# Forecasts are generated nightly, and models are trained in the Tuesday run (Monday is 0).
NIGHTLY_RUN_TIME = time(2)
TRAINING_WEEKDAY = 1

LOOKBACK_DAYS = 90
MIN_HISTORY = 90
HORIZON_DAYS = 15
FEATURE_TTL_DAYS = 365
DAYS_PER_YEAR = 365.25


def training_day(day: date) -> date:
    """Return the most recent scheduled training date on or before ``day``."""
    return day - timedelta(days=(day.weekday() - TRAINING_WEEKDAY) % 7)


class Seasonality(NamedTuple):
    """A seasonal component with a ``period`` in days, modelled by ``order`` Fourier (sine and cosine) pairs."""

    name: str
    period: float
    order: int


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the additive model: a piecewise-linear trend plus Fourier seasonalities.

    The model follows Taylor and Letham, "Forecasting at Scale" (2018). An order of 0 disables a seasonality.
    """

    yearly_order: int = 10
    weekly_order: int = 3
    daily_order: int = 4
    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    regressor_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    noise_prior_scale: float = 0.5
    noise_floor: float = 0.001
    interval_width: float = 0.95
    model_version: str = "additive_v1"

    def __post_init__(self) -> None:
        if (
            min(
                self.yearly_order,
                self.weekly_order,
                self.daily_order,
                self.changepoints,
            )
            < 0
        ):
            raise ValueError(
                "seasonal orders and the number of changepoints must not be negative"
            )
        if not (0 < self.interval_width < 1 and 0 < self.changepoint_range <= 1):
            raise ValueError(
                "interval_width and changepoint_range must lie between 0 and 1"
            )
        prior_scales = [
            value for name, value in asdict(self).items() if name.endswith("_scale")
        ]
        if min(*prior_scales, self.noise_floor) <= 0:
            raise ValueError("prior scales and the noise floor must be positive")

    @property
    def seasons(self) -> tuple[Seasonality, ...]:
        """The seasonal components, in the order their coefficients are stored."""
        return (
            Seasonality("yearly", DAYS_PER_YEAR, self.yearly_order),
            Seasonality("weekly", 7.0, self.weekly_order),
            Seasonality("daily", 1.0, self.daily_order),
        )

    @property
    def seasonal_terms(self) -> int:
        """The number of seasonal coefficients in a model."""
        return 2 * sum(season.order for season in self.seasons)

    @property
    def z_score(self) -> float:
        """The half-width of the prediction interval in standard deviations, rounded to six decimals."""
        return round(NormalDist().inv_cdf(0.5 + self.interval_width / 2), 6)

    def to_params(self) -> dict[str, str]:
        """Serialize the settings to strings for the run log, adding an enabled flag for each seasonality."""
        flags = {
            f"{season.name}_seasonality": season.order > 0 for season in self.seasons
        }
        return {name: str(value) for name, value in (flags | asdict(self)).items()}

    @classmethod
    def from_params(cls, params: Mapping[str, str]) -> ModelSettings:
        """Deserialize settings from a run's logged parameters."""
        return cls(
            **{
                field.name: type(field.default)(params[field.name])
                for field in fields(cls)
            }
        )


DEFAULT_SETTINGS = ModelSettings()


def with_max_seasonal_orders(candidates: Sequence[ModelSettings]) -> ModelSettings:
    """Return the first candidate with each seasonal order set to its maximum, so one layout can fit and score them all."""
    if (
        len(
            {
                (candidate.changepoints, candidate.changepoint_range)
                for candidate in candidates
            }
        )
        != 1
    ):
        raise ValueError(
            "candidates that are fitted together must place their changepoints alike"
        )
    order_fields = [f"{season.name}_order" for season in candidates[0].seasons]
    return replace(
        candidates[0],
        **{
            name: max(getattr(cfg, name) for cfg in candidates) for name in order_fields
        },
    )
