"""Scalar column functions: expected gear, alert rules, event-time parsing,
color indicators and deterministic identifiers and draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default alert bounds: a reading alerts above these (strictly).
MAX_SPEED = 120
MAX_RPM = 6000
# Speed covered by one gear when deriving the expected gear.
GEAR_STEP = 30
# Colors the alert summary counts by default.
SUMMARY_COLORS = ("black", "white", "silver")

# Accepted event-time text: a date, optionally followed by a space or 'T' and a
# time with optional fractional seconds; white space around it is ignored.
_EVENT_TIME = r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_gear(speed: str | Column = "speed", step: int = GEAR_STEP) -> Column:
    """The gear a speed implies: speed / step rounded half away from zero, as INT.

    No clamping: speeds 0-14 give 0 and 255 gives 9.  ``round`` is half-up on
    the magnitude, never banker's rounding, so 135 gives 5.
    """
    return F.round(_col(speed) / F.lit(step)).cast("int")


def speed_rule(speed: str | Column = "speed", max_speed: int = MAX_SPEED) -> Column:
    return _col(speed) > F.lit(max_speed)


def rpm_rule(rpm: str | Column = "rpm", max_rpm: int = MAX_RPM) -> Column:
    return _col(rpm) > F.lit(max_rpm)


def gear_rule(gear: str | Column = "gear", expected: str | Column = "expected_gear") -> Column:
    return _col(gear) != _col(expected)


def rules_all(max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> Column:
    """True when all three rules are broken; null operands make it not true."""
    return speed_rule(max_speed=max_speed) & rpm_rule(max_rpm=max_rpm) & gear_rule()


def rules_any(max_speed: int = MAX_SPEED, max_rpm: int = MAX_RPM) -> Column:
    """True when at least one rule is broken, even if the others are unknown."""
    return speed_rule(max_speed=max_speed) | rpm_rule(max_rpm=max_rpm) | gear_rule()


def color_indicator(value: str, color: str | Column = "color_name") -> Column:
    """1 when the lower-cased color equals ``value`` exactly (no trimming), else 0.

    Summed, it gives a count that is null on empty input, like the other
    summary measures.
    """
    return F.when(F.lower(_col(color)) == F.lit(value), 1).otherwise(0)


def parse_event_time(text: str | Column = "event_time") -> Column:
    """Parse event-time text as a UTC TIMESTAMP; anything malformed gives null.

    Accepts ``yyyy-MM-dd``, or that date and ``HH:mm:ss[.fraction]`` separated by
    a space or 'T', with surrounding white space.  Impossible dates give null.
    The zone is written into the text, so the session time zone does not
    matter, and ``try_cast`` never fails the job.
    """
    t = _col(text)
    date = F.regexp_extract(t, _EVENT_TIME, 1)
    clock = F.regexp_extract(t, _EVENT_TIME, 2)
    iso = F.concat(date, F.lit("T"), F.when(clock == "", F.lit("00:00:00")).otherwise(clock), F.lit("Z"))
    return F.when(t.rlike(_EVENT_TIME), iso).try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def lag_micros(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def all_null(*cols: str | Column) -> Column:
    """True when every given column is null (an undecodable message)."""
    out = None
    for c in cols:
        cond = _col(c).isNull()
        out = cond if out is None else out & cond
    return out


def _hash_key(seed: int, field: str, keys) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *[_col(k) for k in keys])


def uniform_int(lo: int, hi: int, *keys: str | Column, seed: int = 0, field: str = "") -> Column:
    """A uniform integer draw from [lo, hi], both inclusive.

    With keys, the draw is a hash of (seed, field, keys): the same inputs give
    the same value whatever the partitioning, so a recomputed task after an
    executor loss reproduces its rows.  Without keys it uses ``rand(seed)``.
    """
    span = hi - lo + 1
    if keys:
        return (F.lit(lo) + F.pmod(_hash_key(seed, field, keys), F.lit(span))).cast("int")
    return (F.lit(lo) + F.floor(F.rand(seed) * span)).cast("int")


def event_id(*keys: str | Column, seed: int = 0) -> Column:
    """A 36-character identifier laid out 8-4-4-4-12 in lower-case hex.

    With keys it is the md5 of (seed, keys), so it is reproducible; without keys
    it is a random ``uuid()``.
    """
    if not keys:
        return F.expr("uuid()")
    h = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *[F.coalesce(_col(k).cast("string"), F.lit("\u0000")) for k in keys]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def format_event_time(ts: str | Column | None = None) -> Column:
    """Format a zone-less timestamp (default: now) as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.current_timestamp() if ts is None else _col(ts), "yyyy-MM-dd HH:mm:ss")
