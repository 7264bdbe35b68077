"""Sketch-based approximate aggregations and predictive models."""

from martkit.jobs.estimates.fill_model import quick_fill_prediction
from martkit.jobs.estimates.frequencies import (
    stored_event_concentration,
    stored_event_frequencies,
    stored_heavy_hitters,
)
from martkit.jobs.estimates.salary_model import salary_prediction
from martkit.jobs.estimates.sketches import (
    approx_candidate_reach,
    approx_market_breadth,
    approx_salary_quantiles,
    event_heavy_hitters,
)

__all__ = [
    "approx_candidate_reach",
    "approx_market_breadth",
    "approx_salary_quantiles",
    "event_heavy_hitters",
    "quick_fill_prediction",
    "salary_prediction",
    "stored_event_concentration",
    "stored_event_frequencies",
    "stored_heavy_hitters",
]
