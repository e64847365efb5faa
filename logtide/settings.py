"""Settings that affect the results of the metric jobs."""

from __future__ import annotations

from dataclasses import dataclass

WINDOW_MINUTES = 10

# Maximum clock skew: an event time further than this ahead of its arrival time indicates a faulty clock.
CLOCK_TOLERANCE_MINUTES = 60

# Inactivity timeout: a longer gap between a client's requests ends the session.
SESSION_GAP_MINUTES = 30


@dataclass(frozen=True)
class MetricSettings:
    """Window duration, spike thresholds and allowed lateness.

    A window is flagged when one client makes at least ``ip_floor`` requests in it, or when it contains at least
    ``status_floor`` responses of one error class. ``lateness_minutes`` only applies to streams: a window closes
    that long after its end. ``None`` keeps every window open, as required for backfills.
    """

    window_minutes: int = WINDOW_MINUTES
    ip_floor: int = 500
    status_floor: int = 200
    lateness_minutes: int | None = 5

    def __post_init__(self) -> None:
        for name in ("window_minutes", "ip_floor", "status_floor"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.lateness_minutes is not None and self.lateness_minutes < 0:
            raise ValueError("lateness_minutes must not be negative")


DEFAULT_SETTINGS = MetricSettings()
BACKFILL_SETTINGS = MetricSettings(lateness_minutes=None)
