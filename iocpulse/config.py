"""Default parameters of the indicator-trend jobs.

These are the settings the jobs use unless a caller overrides them; each
function exposes the relevant ones as keyword arguments.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    # Event-time watermark delay of the live stream.
    watermark_delay: str = "60 seconds"
    # Tumbling count window.
    count_window: str = "1 hour"
    # Trend window: the last `trend_size` hourly counts of a token, emitted every `trend_slide` counts.
    trend_size: int = 5
    trend_slide: int = 1
    # Relative distance from the window mean below which a count is steady (32-bit float).
    trend_tolerance: float = 0.01
    # Alert cooldown per token, measured on window_end.
    alert_cooldown_hours: int = 24
    # Text put in front of the token in a published alert.
    alert_lead_in: str = "Rising indicator: "
    # Languages kept by the feed selection.
    languages: tuple[str, ...] = ("en",)


DEFAULTS = Defaults()
