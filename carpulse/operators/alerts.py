"""Alert detection: the speed, rpm and gear rules and what to do with them.

A row breaks the speed rule when ``speed > max_speed``, the rpm rule when
``rpm > max_rpm`` and the gear rule when ``gear != expected_gear``.  Bounds
are strict.  SQL's three-valued logic decides null operands: under
``match="all"`` a null operand drops the row; under ``match="any"`` one true
rule keeps it even when the others are unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.functions.columns import MAX_RPM, MAX_SPEED, all_null, gear_rule, rpm_rule, rules_all, rules_any, speed_rule

MATCHES = ("all", "any")

# Categories of a record on the alert topic, in report order.
AUDIT_CATEGORIES = ("undecodable", "all_rules", "some_rules", "no_rule", "undetermined")


def detect_alerts(df: DataFrame, max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM, match: str = "all") -> DataFrame:
    """Keep the rows that break all (default) or any of the three rules, unchanged."""
    if match == "all":
        return df.where(rules_all(max_speed, max_rpm))
    if match == "any":
        return df.where(rules_any(max_speed, max_rpm))
    raise ValueError(f"match must be one of {MATCHES}, not {match!r}")


def with_rule_flags(df: DataFrame, max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> DataFrame:
    """Add ``speed_rule``, ``rpm_rule`` and ``gear_rule``: true, false or null."""
    return df.select(
        "*",
        speed_rule(max_speed=max_speed).alias("speed_rule"),
        rpm_rule(max_rpm=max_rpm).alias("rpm_rule"),
        gear_rule().alias("gear_rule"),
    )


def rule_breakdown(df: DataFrame, max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> DataFrame:
    """Row counts per combination of rule outcomes that occurs."""
    flags = with_rule_flags(df, max_speed, max_rpm)
    return flags.groupBy("speed_rule", "rpm_rule", "gear_rule").agg(F.count(F.lit(1)).alias("rows"))


def audit_categories(df: DataFrame, fields: list[str], max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> DataFrame:
    """Record counts per audit category, all five present (0 when empty).

    'undecodable': every decoded field null; 'all_rules': all three rules
    true; 'some_rules': one or two true; 'no_rule': all three false;
    'undetermined': none true and at least one unknown.  Computed as one
    partially aggregated row, then unpivoted.
    """
    rules = [speed_rule(max_speed=max_speed), rpm_rule(max_rpm=max_rpm), gear_rule()]
    trues = sum((F.coalesce(r, F.lit(False)).cast("int") for r in rules), F.lit(0))
    unknowns = sum((r.isNull().cast("int") for r in rules), F.lit(0))
    category = (
        F.when(all_null(*fields), "undecodable")
        .when(trues == 3, "all_rules")
        .when(trues > 0, "some_rules")
        .when(unknowns == 0, "no_rule")
        .otherwise("undetermined")
    )
    tagged = df.select(category.alias("category"))
    counts = tagged.agg(*[F.count_if(F.col("category") == c).alias(c) for c in AUDIT_CATEGORIES])
    return counts.unpivot([], list(AUDIT_CATEGORIES), "category", "records")
