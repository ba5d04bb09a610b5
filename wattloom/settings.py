"""Business settings: the supply area's time zone and the anomaly detection thresholds."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Meters report in Asia/Kolkata local time, which has no daylight saving.
UTC_OFFSET = timedelta(hours=5, minutes=30)

# A reading is late if it is ingested more than this many seconds after its event time.
ALLOWED_LATENESS_SECONDS = 86_400


def wall_clock_now() -> datetime:
    """Return the current time in the meters' time zone as a naive datetime."""
    return datetime.now(timezone(UTC_OFFSET)).replace(tzinfo=None)


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the three anomaly rules, the severity levels and gap filling.

    Attributes:
        baseline_days: Lookback window of the rolling mean, in days.
        spike_factor: Multiple of the rolling mean above which a reading is a spike.
        spike_warm_up: Minimum number of readings in the rolling window before a spike can be flagged.
        zero_run: Number of consecutive zero readings that counts as an outage.
        deviation_sigmas: Number of standard deviations from the hour-of-week mean that counts as a deviation.
        high_pct: Minimum absolute percentage deviation from the expected value for a HIGH alert.
        medium_pct: Minimum absolute percentage deviation from the expected value for a MEDIUM alert.
        fill_gap_hours: Longest gap, in missing clock hours, to forward-fill with hourly readings; 0 disables filling.
    """

    baseline_days: int = 7
    spike_factor: float = 3.0
    spike_warm_up: int = 1
    zero_run: int = 3
    deviation_sigmas: float = 2.0
    high_pct: float = 200.0
    medium_pct: float = 75.0
    fill_gap_hours: int = 0

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 0 or (value == 0 and name != "fill_gap_hours"):
                raise ValueError(f"{name} must be above zero, not {value}")
        if self.medium_pct > self.high_pct:
            raise ValueError("medium_pct must not be above high_pct")


STANDARD_RULES = AnomalyRules()

# Raises fewer alerts: a shorter baseline with a one-day warm-up, and higher thresholds throughout.
STRICT_RULES = AnomalyRules(
    baseline_days=3,
    spike_factor=4,
    spike_warm_up=24,
    zero_run=6,
    deviation_sigmas=2.5,
    high_pct=300,
    medium_pct=100,
)
