"""Brute-force references used by the tests: plain Python over collected rows."""

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
READING_FIELDS = [("event_id", "s"), ("event_time", "s"), ("car_id", "s"), ("speed", "i"), ("rpm", "i"), ("gear", "i")]
ENRICHED_FIELDS = READING_FIELDS + [("expected_gear", "d"), ("driver_id", "s"), ("brand_name", "s"),
                                    ("model_name", "s"), ("color_name", "s")]
_TIME = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?\s*$")


def decode(raw, fields):
    """Decode one payload by the message rules, as a tuple of field values."""
    null = tuple(None for _ in fields)
    if raw is None:
        return null
    text = bytes(raw).decode("utf-8")
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = json.loads(text.replace("'", '"'))
        except ValueError:
            return null
    if not isinstance(obj, dict):
        return null
    out = []
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif kind == "s":
            out.append(str(v) if isinstance(v, (str, int)) and not isinstance(v, bool) else None)
        elif kind == "i":
            ok = isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX
            out.append(v if ok else None)
        else:
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return tuple(out)


def expected_gear(speed):
    if speed is None:
        return None
    return int((Decimal(speed) / Decimal(30)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def parse_time(text):
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    date, hh, mm, ss, frac = m.groups()
    try:
        d = dt.datetime.strptime(date, "%Y-%m-%d")
        if hh is not None:
            d = d.replace(hour=int(hh), minute=int(mm), second=int(ss))
            if frac:
                d = d.replace(microsecond=int((frac[1:] + "000000")[:6]))
    except ValueError:
        return None
    return d


def rule_values(speed, rpm, gear, expected, max_speed=120, max_rpm=6000):
    s = None if speed is None else speed > max_speed
    r = None if rpm is None else rpm > max_rpm
    g = None if gear is None or expected is None else gear != expected
    return s, r, g


def keep_all(rules):
    return all(x is True for x in rules)


def keep_any(rules):
    return any(x is True for x in rules)


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def summary(rows, colors=("black", "white", "silver")):
    """The one-row alert summary of dict rows."""
    if not rows:
        return (0,) + (None,) * (len(colors) + 3)
    counts = tuple(sum(1 for r in rows if r["color_name"] is not None and r["color_name"].lower() == c) for c in colors)

    def mx(k):
        vals = [r[k] for r in rows if r[k] is not None]
        return max(vals) if vals else None

    return (len(rows),) + counts + (mx("speed"), mx("gear"), mx("rpm"))
