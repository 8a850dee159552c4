"""Parameters of the two curation presets.

The 28-day preset works at family (``parent_asin``) grain with calendar-day
offsets; the 90-day preset works at variant (``asin``) grain with elapsed
24-hour periods. Thresholds are fields so a caller can sweep them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CurationRules:
    """Windows and gates of the 28-day family pipeline."""

    key: str = "parent_asin"
    early_lo: int = 0
    early_hi: int = 27
    future_lo: int = 28
    future_hi: int = 55
    min_early_reviews: int = 3
    horizon_days: int = 55
    success_min_rating: float = 3.5
    stability_tolerance: float = 0.5
    low_star_max: float = 2.0
    early_window_days: int = 28


@dataclass(frozen=True)
class MarketRules:
    """Window of the 90-day variant pipeline."""

    key: str = "asin"
    min_launch_year: int = 2013
    max_elapsed_days: int = 90


RULES_28D = CurationRules()
RULES_90D = MarketRules()

# Sentiment polarity cuts: the 28-day features use +/-0.05 inclusive,
# the 90-day features use +/-0.5 strict.
POLARITY_CUT_28D = 0.05
POLARITY_CUT_90D = 0.5
