"""Business parameters shared by the jobs. None depend on the current time, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date

# Default reporting date for queries.
AS_OF = date(2026, 8, 1)

# Default load date for merged exports: the next monthly load after ``AS_OF``.
NEXT_LOAD_DATE = date(2026, 9, 1)

# First date covered by the exports. Weekly series start on the following Monday.
HISTORY_START = date(2022, 1, 1)

# A new client counts as retained if they return within this many days.
RETURN_WINDOW_DAYS = 90


@dataclass(frozen=True)
class OutreachRule:
    """Outreach eligibility thresholds: regular clients with a known visit cadence who are overdue but not churned."""

    min_visits: int = 3
    min_gap_days: float = 7
    max_gap_days: float = 120
    overdue_factor: float = 1.5
    gone_after_days: int = 365


@dataclass(frozen=True)
class Band:
    """An inclusive range of expected values; ``high=None`` means no upper bound."""

    low: float
    high: float | None = None


@dataclass(frozen=True)
class CheckBands:
    """Expected row count and revenue ranges for a build. The defaults suit a single salon."""

    transaction_rows: Band = Band(6_000, 20_000)
    total_revenue: Band = Band(700_000, 2_000_000)
    outreach_rows: Band = Band(1, 200)


DEFAULT_RULE = OutreachRule()
SINGLE_SALON_BOUNDS = CheckBands()
NON_EMPTY_BOUNDS = CheckBands(Band(1), Band(1), Band(1))
