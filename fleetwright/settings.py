"""Analysis settings and assumptions. Callers can override any default."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace
from datetime import date

from fleetwright.functions.months import format_month, parse_month

# Scenario amounts: list price and monthly insurance by segment, monthly parking by city tier.
LIST_PRICES = {"A": 16000, "B": 20000, "C": 25000, "D": 32000, "E": 45000, "F": 60000}
MONTHLY_INSURANCE = {"A": 100, "B": 120, "C": 150, "D": 180, "E": 220, "F": 280}
MONTHLY_PARKING = {"large": 180, "medium": 120, "small": 80}

# Maps each rental market body type to the fleet segment (size class) it competes with.
CAR_TYPE_SEGMENTS = {
    "subcompact": "B",
    "hatchback": "B",
    "sedan": "C",
    "coupe": "C",
    "estate": "D",
    "suv": "D",
    "van": "D",
    "convertible": "E",
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CostModel:
    """Vehicle cost assumptions, needed because invoices only record maintenance."""

    list_prices: Mapping[str, float] = field(default_factory=LIST_PRICES.copy)
    default_list_price: float = 25000
    list_price_year: int = 2018
    price_step_per_year: float = 0.02
    lowest_price_factor: float = 0.85
    purchase_lead_days: int = 30
    life_months: int = 60
    residual_rate: float = 0.35
    insurance: Mapping[str, float] = field(default_factory=MONTHLY_INSURANCE.copy)
    default_insurance: float = 150
    parking: Mapping[str, float] = field(default_factory=MONTHLY_PARKING.copy)
    disposal_cutoff: date = date(2022, 1, 1)

    def __post_init__(self) -> None:
        _require(self.life_months > 0, "life_months must be positive")
        _require(0 <= self.residual_rate <= 1, "residual_rate must lie between 0 and 1")
        _require(
            set(self.parking) <= set(MONTHLY_PARKING),
            "parking names an unknown city tier",
        )

    def revised(self, **overrides: object) -> CostModel:
        """Return a copy with the overrides applied. Mappings are merged into the existing ones."""
        merged = {
            name: (
                {**getattr(self, name), **value}
                if isinstance(value, Mapping)
                else value
            )
            for name, value in overrides.items()
        }
        return replace(self, **merged)


@dataclass(frozen=True)
class Market:
    """Settings for deriving each fleet segment's monthly rent from rental listings."""

    segments: Mapping[str, str] = field(default_factory=CAR_TYPE_SEGMENTS.copy)
    default_segment: str = "C"
    days_per_month: int = 30


@dataclass(frozen=True)
class Scenario:
    """Utilisation (share of days rented) and the quantile used to cap monthly maintenance."""

    utilisation: float = 0.65
    cap_quantile: float = 0.99

    def __post_init__(self) -> None:
        _require(0 <= self.utilisation <= 1, "utilisation must lie between 0 and 1")
        _require(0 <= self.cap_quantile <= 1, "cap_quantile must lie between 0 and 1")


@dataclass(frozen=True)
class Windows:
    """The observation window for features and the later outcome window for the churn label.

    Months use ``YYYY-MM`` format and both bounds are inclusive. The windows must not overlap, or
    the label would leak into the features.
    """

    observe_start: str = "2021-01"
    observe_end: str = "2022-06"
    outcome_start: str = "2022-07"
    outcome_end: str = "2023-02"

    def __post_init__(self) -> None:
        observe_start, observe_end, outcome_start, outcome_end = map(
            parse_month, astuple(self)
        )
        _require(
            observe_start <= observe_end < outcome_start <= outcome_end,
            "the outcome window must follow the observation window, and neither may be empty",
        )

    @property
    def anchor(self) -> int:
        """Index of the last observed month, the reference point for recency."""
        return parse_month(self.observe_end)

    @property
    def anchor_year(self) -> int:
        """Reference year for calculating vehicle age."""
        return int(self.observe_end[:4])

    @property
    def observed_months(self) -> int:
        """Length of the observation window in months."""
        return self.anchor - parse_month(self.observe_start) + 1

    @property
    def horizon_months(self) -> int:
        """Number of months from the anchor to the end of the outcome window."""
        return parse_month(self.outcome_end) - self.anchor

    def shifted(self, months: int) -> Windows:
        """Return both windows shifted forward by ``months`` (backward if negative)."""
        return Windows(
            *(format_month(parse_month(bound) + months) for bound in astuple(self))
        )

    def anchored_at(self, month: str) -> Windows:
        """Return both windows shifted so that the observation window ends in ``month``."""
        return self.shifted(parse_month(month) - self.anchor)


@dataclass(frozen=True)
class Segmentation:
    """Settings for RFM rank scoring and the k-means run that cross-checks the rule-based tiers.

    Each k-means restart caches its own copy of the feature vectors while it runs, so concurrency
    is limited to ``concurrent_fits``.
    """

    bins: int = 4
    clusters: int = 4
    starts: int = 10
    silhouette_sample: int = 5000
    seed: int = 42
    concurrent_fits: int = 5

    def __post_init__(self) -> None:
        _require(self.bins >= 2, "bins must be at least 2")
        _require(self.clusters >= 2, "clusters must be at least 2")
        _require(self.starts >= 1, "starts must be at least 1")
        _require(self.concurrent_fits >= 1, "concurrent_fits must be at least 1")


@dataclass(frozen=True)
class Training:
    """Train/test split and hyperparameters for the price and churn models.

    A random forest of deep trees grows with its training set, and every task must hold it in
    memory. It is therefore trained on at most ``forest_max_rows`` vehicles, sampled by a seeded
    hash of their IDs. The other models use the full training set, and every model scores every
    vehicle. Each running fit caches its own copy of the training set, so concurrency is limited
    to ``concurrent_fits``.
    """

    seed: int = 42
    test_share: float = 0.2
    ridge_alpha: float = 1.0
    logistic_c: float = 1.0
    forest_trees: int = 300
    forest_leaf_rows: int = 20
    boosting_trees: int = 100
    boosting_depth: int = 3
    boosting_rate: float = 0.1
    forest_max_rows: int = 50_000
    concurrent_fits: int = 4

    def __post_init__(self) -> None:
        _require(
            0 < self.test_share < 1, "test_share must lie strictly between 0 and 1"
        )
        _require(self.ridge_alpha >= 0, "ridge_alpha must not be negative")
        _require(self.logistic_c > 0, "logistic_c must be positive")
        _require(self.forest_max_rows >= 1, "forest_max_rows must be at least 1")
        _require(self.concurrent_fits >= 1, "concurrent_fits must be at least 1")


@dataclass(frozen=True)
class Settings:
    """All settings for a full analysis run."""

    costs: CostModel = field(default_factory=CostModel)
    market: Market = field(default_factory=Market)
    scenario: Scenario = Scenario()
    windows: Windows = Windows()
    segmentation: Segmentation = Segmentation()
    training: Training = Training()
