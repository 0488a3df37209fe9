"""Column expressions shared by every query.

All of them are built from Spark's built-in functions, so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from carpulse.functions.columns import (
    all_null,
    color_indicator,
    event_id,
    expected_gear,
    format_event_time,
    gear_rule,
    lag_micros,
    parse_event_time,
    rpm_rule,
    rules_all,
    rules_any,
    speed_rule,
    uniform_int,
    utc_date,
)

__all__ = [
    "all_null",
    "color_indicator",
    "event_id",
    "expected_gear",
    "format_event_time",
    "gear_rule",
    "lag_micros",
    "parse_event_time",
    "rpm_rule",
    "rules_all",
    "rules_any",
    "speed_rule",
    "uniform_int",
    "utc_date",
]
