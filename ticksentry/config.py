"""Exchange trading hours and monitoring thresholds."""

from dataclasses import dataclass
from datetime import time

# Trading hours, session length in minutes, and the cutoff time for the daily copy.
SESSION_OPEN = time(9, 15)
SESSION_CLOSE = time(15, 30)
SESSION_MINUTES = 375
COPY_CUTOFF = time(15, 31)

# Bar widths, in minutes, that the monitoring thresholds are designed for.
BAR_WIDTHS = (1, 5)

# Approximate bytes of input files per micro-batch when a streaming job processes a backlog.
BATCH_BYTES = 4 << 30


def validate_bar_width(minutes: int) -> int:
    """Return ``minutes`` if it is a supported bar width, else raise ``ValueError``."""
    if minutes not in BAR_WIDTHS:
        raise ValueError(f"bar width must be 1 or 5 minutes, not {minutes!r}")
    return int(minutes)


@dataclass(frozen=True)
class MonitorRules:
    """Thresholds for flagging a bar as a spike and escalating a spike to an alert.

    Attributes:
        minutes: Bar width in minutes.
        spike_multiple: A bar is a spike if its trade count exceeds this multiple of the baseline.
        min_repeat: Minimum number of spikes for the instrument that day, including the current one, for an alert.
        min_trades: Minimum trade count for an alert.
        qty_multiple: Minimum volume for an alert, as a multiple of the baseline.
        basic_multiple: The basic monitor flags bars whose trade count exceeds this multiple of the baseline.
    """

    minutes: int = 1
    spike_multiple: int = 3
    min_repeat: int = 4
    min_trades: int = 20
    qty_multiple: int = 2
    basic_multiple: int = 2

    def __post_init__(self) -> None:
        validate_bar_width(self.minutes)


DEFAULT_RULES = MonitorRules()
FIVE_MINUTE_RULES = MonitorRules(minutes=5)
