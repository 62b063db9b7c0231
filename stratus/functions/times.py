"""Nanosecond times as plain longs.

Spark timestamps stop at microseconds, so event times stay ``bigint`` nanoseconds since the
epoch. Parsing and formatting use fixed-position text and date arithmetic only, so results do
not depend on the session time zone, and arithmetic uses the ``try_`` forms so an overflow
gives NULL instead of failing a task.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND

# RFC 3339 date-time: 'T', 't' or a blank between date and time, 0 to 9 fraction digits,
# then 'Z', a numeric offset or nothing (taken as UTC).
RFC3339 = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:?[0-9]{2})?$"
)


def parse_rfc3339_ns(text: Column) -> Column:
    """RFC 3339 text to epoch nanoseconds; any other text gives NULL."""
    ok = text.rlike(RFC3339)
    days = F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    hh = F.substring(text, 12, 2).try_cast("int")
    mi = F.substring(text, 15, 2).try_cast("int")
    ss = F.substring(text, 18, 2).try_cast("int")
    rest = F.substring(text, 20, 64)
    frac = F.regexp_extract(rest, r"^\.([0-9]+)", 1)
    nanos = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 9, "0").try_cast("long"))
    off = F.regexp_extract(rest, r"([+-][0-9]{2}:?[0-9]{2})$", 1)
    off_sign = F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_digits = F.regexp_replace(off, r"[+:-]", "")
    off_seconds = F.when(
        off == "", F.lit(0)
    ).otherwise(off_sign * (F.substring(off_digits, 1, 2).try_cast("int") * 3600
                            + F.substring(off_digits, 3, 2).try_cast("int") * 60))
    valid = ok & (hh <= 23) & (mi <= 59) & (ss <= 59) & days.isNotNull()
    seconds = days.cast("long") * 86400 + hh * 3600 + mi * 60 + ss - off_seconds
    return F.when(
        valid,
        F.try_add(F.try_multiply(seconds, F.lit(NANOS_PER_SECOND)), nanos),
    )


def floor_div(col: Column, n: int) -> Column:
    """Floor division of a long by a positive constant, exact for the whole long range."""
    return F.floor(col.cast("decimal(20,0)") / F.lit(n).cast("decimal(20,0)")).cast("long")


def format_rfc3339_ns(ns: Column) -> Column:
    """Epoch nanoseconds to UTC RFC 3339: no fraction when it is zero, else nine digits."""
    frac = F.pmod(ns, F.lit(NANOS_PER_SECOND))
    seconds = floor_div(ns, NANOS_PER_SECOND)
    days = floor_div(seconds, 86400)
    sod = seconds - days * 86400
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).try_cast("int"),
        ((sod % 3600) / 60).try_cast("int"),
        (sod % 60).try_cast("int"),
    )
    date = F.date_from_unix_date(days.try_cast("int")).cast("string")
    base = F.concat(date, F.lit("T"), clock)
    return F.when(
        ns.isNotNull(),
        F.when(frac == 0, F.concat(base, F.lit("Z"))).otherwise(
            F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 9, "0"), F.lit("Z"))
        ),
    )


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds to a Spark timestamp at microsecond precision (floored)."""
    return F.timestamp_micros(floor_div(ns, 1000))


def ns_to_date(ns: Column) -> Column:
    """UTC calendar date of an epoch-nanosecond time."""
    return F.date_from_unix_date(floor_div(ns, NANOS_PER_DAY).try_cast("int"))


def timestamp_to_ns(ts: Column) -> Column:
    return F.unix_micros(ts) * 1000


# ---------------------------------------------------------------------------------------
# Driver-side bounds: validated and frozen before any data is read.

_RELATIVE = re.compile(r"^-(\d+)([smhd])$")
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}
_ABSOLUTE = re.compile(RFC3339)


def instant_ns(text: str) -> int:
    """An RFC 3339 instant to epoch nanoseconds; raises ValueError on anything else."""
    if not _ABSOLUTE.match(text):
        raise ValueError(f"not an RFC 3339 instant: {text!r}")
    date = _dt.date.fromisoformat(text[:10])
    hh, mi, ss = int(text[11:13]), int(text[14:16]), int(text[17:19])
    if hh > 23 or mi > 59 or ss > 59:
        raise ValueError(f"not an RFC 3339 instant: {text!r}")
    rest = text[19:]
    frac = 0
    m = re.match(r"^\.(\d+)", rest)
    if m:
        frac = int(m.group(1).ljust(9, "0"))
    offset = 0
    m = re.search(r"([+-])(\d{2}):?(\d{2})$", rest)
    if m:
        offset = (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * (-1 if m.group(1) == "-" else 1)
    days = (date - _dt.date(1970, 1, 1)).days
    seconds = days * 86400 + hh * 3600 + mi * 60 + ss - offset
    return seconds * NANOS_PER_SECOND + frac


def resolve_bound(spec: str | None, now: str | int, name: str = "bound") -> int | None:
    """A window bound to epoch nanoseconds.

    ``now`` in any case, ``-<n>`` with unit s, m, h or d counted back from ``now`` truncated to
    the whole second, or an RFC 3339 instant. Blank means unbounded (None). Anything else is
    rejected before any data is read.
    """
    if spec is None or not spec.strip():
        return None
    spec = spec.strip()
    now_ns = now if isinstance(now, int) else instant_ns(now)
    now_s = (now_ns // NANOS_PER_SECOND) * NANOS_PER_SECOND
    if spec.lower() == "now":
        return now_s
    if spec.startswith("-"):
        m = _RELATIVE.match(spec)
        if not m:
            raise ValueError(f"{name} {spec!r} is not a relative offset such as '-15m'")
        return now_s - int(m.group(1)) * _UNIT_SECONDS[m.group(2)] * NANOS_PER_SECOND
    try:
        return instant_ns(spec)
    except ValueError:
        raise ValueError(f"{name} {spec!r} is neither a relative offset nor an RFC 3339 instant")
