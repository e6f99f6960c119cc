"""Study parameters: scope codes, anomaly thresholds, price bands and time splits.

All operators take a :class:`StudyConfig`; the defaults describe one study year of
apartment sales.  Periods are computed with month arithmetic, so a config for any
year (or a December validation month) works the same way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


# Month abbreviations used in reports and in the monthly sheet names (JAN-2025 ...).
MONTH_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Price-band labels, in band order, for the cuts in StudyConfig.price_cuts.
BAND_LABELS = (
    "Até R$ 300 mil",
    "R$ 300–500 mil",
    "R$ 500 mil–1 mi",
    "R$ 1–2 mi",
    "R$ 2–5 mi",
    "Acima de R$ 5 mi",
)

# Grade letters for construction-standard codes whose last digit is 0 to 5.
PATTERN_GRADES = ("Padrão A", "Padrão B", "Padrão C", "Padrão D", "Padrão E", "Padrão F")


@dataclass(frozen=True)
class GradientBoostingSettings:
    """Hyperparameters of the boosted-tree regressor.

    ``learning_rate`` is the shrinkage per tree, ``l2_leaf_penalty`` the ridge
    penalty on leaf values; rows and features are sampled once per tree.
    """

    max_depth: int = 6
    learning_rate: float = 0.05
    n_trees: int = 500
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    l2_leaf_penalty: float = 1.0
    seed: int = 42
    max_bins: int = 64

    def label(self) -> str:
        return f"d{self.max_depth}_n{self.n_trees}"


FIRST_BOOSTING = GradientBoostingSettings()
FINAL_BOOSTING = GradientBoostingSettings(max_depth=8, learning_rate=0.05, n_trees=800)


@dataclass(frozen=True)
class StudyConfig:
    study_year: int = 2025
    sale_nature: str = "1.Compra e venda"
    apartment_use_code: int = 20
    full_share_pct: float = 100.0
    share_tolerance: float = 1e-9
    min_unit_value: float = 100.0
    min_reference_ratio: float = 0.10
    price_cuts: tuple = (300_000.0, 500_000.0, 1_000_000.0, 2_000_000.0, 5_000_000.0)
    validation_month: int = 11
    test_month: int = 12
    rare_min_count: int = 10
    backtest_first_month: int = 7
    backtest_last_month: int = 11
    numeric_features: tuple = ("built_area", "property_age", "ideal_fraction")
    categorical_features: tuple = ("postal_prefix", "pattern_code")
    month_feature: str = "transaction_month"
    target: str = "declared_value"
    # Columns that carry the answer (reference values, tax base, financing, ratios).
    leakage_columns: tuple = (
        "reference_value",
        "reference_value_prop",
        "tax_base",
        "financed_value",
        "value_per_m2",
        "value_to_reference",
    )
    request_area_range: tuple = (1.0, 3000.0)
    request_first_year: int = 1919
    request_fraction_range: tuple = (0.0001, 1.0)
    high_estimate: float = 5_000_000.0
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.study_year, 1, 1)

    @property
    def year_end(self) -> dt.date:
        """Exclusive end of the study year."""
        return dt.date(self.study_year + 1, 1, 1)

    def month_start(self, month: int) -> dt.date:
        return dt.date(self.study_year, month, 1)

    def month_end(self, month: int) -> dt.date:
        return add_months(self.month_start(month), 1)

    @property
    def feature_order(self) -> tuple:
        """Raw model features in model order: area, prefix, pattern, age, fraction."""
        return ("built_area", "postal_prefix", "pattern_code", "property_age", "ideal_fraction")

    def features(self, include_month: bool) -> tuple:
        return self.feature_order + ((self.month_feature,) if include_month else ())

    def numeric(self, include_month: bool) -> tuple:
        return self.numeric_features + ((self.month_feature,) if include_month else ())

    def split_ranges(self) -> dict:
        """Half-open date ranges of train, validation and test."""
        v0 = self.month_start(self.validation_month)
        t0 = self.month_start(self.test_month)
        return {
            "train": (self.year_start, v0),
            "validation": (v0, self.month_end(self.validation_month)),
            "test": (t0, self.month_end(self.test_month)),
        }


DEFAULT_CONFIG = StudyConfig()
