"""Scalar column expressions.

Everything here is a native ``Column`` expression, so it runs inside whole-stage
code generation. Decimal arithmetic is kept exact until the final cast: Spark's
``round`` on decimals rounds half away from zero, which is the reporting rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_CRITICAL = "critical"
STATUS_WARNING = "warning"
STATUS_NORMAL = "normal"


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A timestamp literal for the report instant (UTC)."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(as_of)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def limit_status(value, lsl, usl, lcl, ucl) -> Column:
    """``critical`` outside the spec limits, else ``warning`` outside the control
    limits, else ``normal``. Comparisons are strict; a NULL limit is no limit and a
    NULL value is normal (NULL comparisons are not true)."""
    v = _col(value)
    crit = (v < _col(lsl)) | (v > _col(usl))
    warn = (v < _col(lcl)) | (v > _col(ucl))
    return (
        F.when(F.coalesce(crit, F.lit(False)), F.lit(STATUS_CRITICAL))
        .when(F.coalesce(warn, F.lit(False)), F.lit(STATUS_WARNING))
        .otherwise(F.lit(STATUS_NORMAL))
    )


def percent_change(current, previous, scale: int) -> Column:
    """(current - previous) / |previous| * 100, rounded half away from zero.

    Computed in decimals and cast to double last; 0 when either side is NULL or the
    previous value is 0.
    """
    cur = _col(current).cast(T.DecimalType(18, 6))
    prev = _col(previous).cast(T.DecimalType(18, 6))
    ratio = F.try_divide(cur - prev, F.abs(prev)) * F.lit(100)
    return F.coalesce(F.round(ratio, scale).cast(T.DoubleType()), F.lit(0.0))


def elapsed_micros(start, end) -> Column:
    """Microseconds from start to end; NULL when either is NULL."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def rounded_units(micros: Column, unit: int) -> Column:
    """Whole units of so many microseconds, rounded half away from zero in integers."""
    half_up = F.abs(micros) + unit // 2
    return (F.signum(micros) * ((half_up - half_up % unit) / unit)).cast(T.LongType())


def duration_minutes(start, end) -> Column:
    """Elapsed whole minutes, rounded half away from zero; NULL while open."""
    return rounded_units(elapsed_micros(start, end), 60_000_000)


def hours_between(start, end) -> Column:
    """Elapsed hours as a fraction (double)."""
    return elapsed_micros(start, end) / F.lit(3_600_000_000.0)


def total_hours(start, end) -> Column:
    """Aggregate: summed hours, rounded once to 2 places, half away from zero."""
    return rounded_units(F.sum(elapsed_micros(start, end)), 36_000_000) / 100


def day_bucket(ts) -> tuple[Column, Column]:
    """UTC calendar date and English three-letter weekday of a timestamp."""
    t = _col(ts)
    return F.to_date(t), F.date_format(t, "EEE")


# Severity labels: 3 / 2 / anything else.
SEVERITY_LABELS = {3: "High Impact", 2: "Medium Impact"}
SEVERITY_LABEL_DEFAULT = "Low Impact"
SEVERITY_COLORS = {3: "critical", 2: "warning"}
SEVERITY_COLOR_DEFAULT = "info"


def severity_label(sev) -> Column:
    s = _col(sev)
    return F.when(s == 3, SEVERITY_LABELS[3]).when(s == 2, SEVERITY_LABELS[2]).otherwise(SEVERITY_LABEL_DEFAULT)


def severity_color(sev) -> Column:
    s = _col(sev)
    return F.when(s == 3, SEVERITY_COLORS[3]).when(s == 2, SEVERITY_COLORS[2]).otherwise(SEVERITY_COLOR_DEFAULT)


def measure_number(evidence_json) -> Column:
    """The integer ``measure_number`` of a JSON evidence column.

    NULL when the JSON is NULL, malformed (text after the object included), lacks the field
    or holds anything but a JSON integer (strings and fractions included).
    """
    # As the only element of an array, an object with anything after it does not parse.
    alone = F.from_json(F.concat(F.lit("["), _col(evidence_json), F.lit("]")), "array<struct<measure_number:int>>")
    return F.when(F.size(alone) == 1, alone[0]["measure_number"])
