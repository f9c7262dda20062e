"""Frozen configuration: formats, vocabularies, rule thresholds and generator settings."""

from __future__ import annotations

from dataclasses import dataclass, field

# Event-time text forms accepted by cleansing: the generator's own form, ISO 8601 in UTC
# with milliseconds and a `Z`, and ISO 8601 with a numeric offset (fraction optional).
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSSX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX",
)

# Category vocabulary: upper-cased raw value -> display spelling.
CATEGORY_VOCABULARY = {
    "GROCERIES": "Groceries",
    "FOOD": "Food",
    "TRAVEL": "Travel",
    "FUEL": "Fuel",
    "PHARMACY": "Pharmacy",
    "DIGITAL": "Digital",
    "ENTERTAINMENT": "Entertainment",
    "SHOPPING": "Shopping",
    "ELECTRONICS": "Electronics",
    "CLOTHING": "Clothing",
    "SALARY": "Salary",
    "BILLS": "Bills",
    "CASH WITHDRAWAL": "Cash Withdrawal",
}

MISSING = "N/A"
OTHER_CATEGORY = "Other"

TITLE_CASE_COLUMNS = ("Type", "Merchant_Name", "Location")
UPPER_CASE_COLUMNS = ("Status", "Transaction_Mode", "Channel", "Country", "Currency")

FRAUD_TYPES = (
    "repeated_declines",
    "foreign_burst",
    "high_amount",
    "international_decline",
    "impossible_travel",
)
MONITOR_TYPES = (
    "back_to_back",
    "night_high",
    "high_velocity",
    "impossible_travel",
    "foreign_activity",
)


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the fraud and monitoring rules. Windows are in whole seconds."""

    home_country: str = "UK"
    decline_min_count: int = 3
    decline_window_s: int = 600
    burst_min_count: int = 2
    burst_window_s: int = 2700
    high_amount: float = 2000.0
    travel_gap_s: int = 1800
    retry_gap_s: int = 600
    night_last_hour: int = 5
    night_amount: float = 1000.0
    velocity_low: int = 4
    velocity_high: int | None = 7
    velocity_window_s: int = 300
    # "month": windows restart each calendar month; "continuous": one series per account.
    scope: str = "month"

    @property
    def lookback_s(self) -> int:
        """Longest trailing window any rule reads."""
        return max(self.decline_window_s, self.burst_window_s, self.velocity_window_s,
                   self.travel_gap_s, self.retry_gap_s)

    @property
    def lookahead_s(self) -> int:
        """Longest forward gap any rule reads (the retry after a decline)."""
        return self.retry_gap_s


@dataclass(frozen=True)
class SkewConfig:
    """Splitting of heavy account series into time slices for the window stage.

    A series (account, month) with more than ``hot_rows`` rows is cut into time slices
    holding about ``slice_rows`` rows each (never narrower than ``slice_s`` seconds,
    which must cover the rules' lookback and lookahead); each slice also carries the rows
    of the lookback before it and the lookahead after it and the nearest row beyond them, so
    every trailing count and neighbour equals that of the uncut series. ``hot_rows=None`` disables splitting.
    """

    hot_rows: int | None = 1_000_000
    slice_s: int = 3600
    slice_rows: int = 500_000
    max_hot_series: int = 100_000


@dataclass(frozen=True)
class GeneratorConfig:
    """Volume and mix of a generated year."""

    seed: int = 7
    year: int = 2024
    accounts: int = 1000
    rows_min: int = 25_000
    rows_max: int = 30_000
    rate_min: float = 0.10
    rate_max: float = 0.20
    external_share: float = 0.4
    mix: tuple[float, float, float] = (0.7, 0.2, 0.1)
    day_hours: tuple[int, int] = (7, 23)
    night_hours: tuple[int, int] = (0, 3)
    atm_amounts: tuple[float, ...] = field(
        default=(10, 20, 30, 40, 50, 60, 80, 100, 150, 200, 250, 300)
    )
