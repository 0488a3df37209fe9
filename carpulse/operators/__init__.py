"""Relational operators of the telemetry domain, all built on DataFrames."""

from carpulse.operators.alerts import audit_categories, detect_alerts, rule_breakdown, with_rule_flags
from carpulse.operators.dedupe import first_delivery
from carpulse.operators.dimensions import (
    Dimensions,
    build_dimensions,
    car_colors,
    car_models,
    car_profile,
    generate_cars,
    load_dimensions,
)
from carpulse.operators.enrichment import enrich, join_cars, join_colors, join_models
from carpulse.operators.summary import (
    by_color,
    color_counts,
    summarize_alerts,
    summarize_days,
    summarize_windows,
    with_event_time,
)
from carpulse.operators.synthetic import generate_readings

__all__ = [
    "Dimensions",
    "audit_categories",
    "build_dimensions",
    "by_color",
    "car_colors",
    "car_models",
    "car_profile",
    "color_counts",
    "detect_alerts",
    "enrich",
    "first_delivery",
    "generate_cars",
    "generate_readings",
    "join_cars",
    "join_colors",
    "join_models",
    "load_dimensions",
    "rule_breakdown",
    "summarize_alerts",
    "summarize_days",
    "summarize_windows",
    "with_event_time",
    "with_rule_flags",
]
