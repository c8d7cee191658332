"""Column builders: validity tests, wind, calendar and era routing.

All of them are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.settings import DEFAULT_ERAS, FILL_THRESHOLD, Box, Era


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text.

    Goes through text, so neither the Python process's zone nor the session's
    zone can shift it (a datetime literal would be read as an instant).
    """
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def is_number(c: str | Column) -> Column:
    """True for a value that is neither NULL nor NaN (never NULL itself)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_valid(c: str | Column) -> Column:
    """A number below the fill threshold in magnitude."""
    c = col(c)
    return is_number(c) & (F.abs(c.cast("double")) < F.lit(FILL_THRESHOLD))


def is_fill(c: str | Column) -> Column:
    """A number whose magnitude marks an undecoded fill value."""
    c = col(c)
    return is_number(c) & (F.abs(c.cast("double")) >= F.lit(FILL_THRESHOLD))


def is_negative_zero(c: str | Column) -> Column:
    """A zero with its sign bit set. Equality cannot tell -0.0 from 0.0."""
    c = col(c)
    return F.coalesce((c == 0) & c.cast("string").startswith("-"), F.lit(False))


def valid_or_null(c: str | Column, fill_aware: bool = False) -> Column:
    """The value where it counts for statistics, else NULL (so aggregates skip it)."""
    c = col(c)
    return F.when(is_valid(c) if fill_aware else is_number(c), c)


def same_value(a: Column, b: Column) -> Column:
    """Equality where NULL equals NULL and NaN equals NaN."""
    return a.eqNullSafe(b)


def wind_speed(u: str | Column, v: str | Column) -> Column:
    """sqrt(u^2 + v^2) in double, stored as FLOAT; NULL and NaN propagate."""
    ud, vd = col(u).cast("double"), col(v).cast("double")
    return F.sqrt(ud * ud + vd * vd).cast("float")


def wind_direction(u: str | Column, v: str | Column) -> Column:
    """180 + degrees(atan2(u, v)): the bearing the wind blows from.

    Spark's atan2 reads -0.0 as 0.0, so calm air gives 180 and a wind from
    due north gives 360; the range is the closed 0..360.
    """
    ud, vd = col(u).cast("double"), col(v).cast("double")
    return (F.lit(180.0) + F.degrees(F.atan2(ud, vd))).cast("float")


def in_box(box: Box, lat: str = "lat", lon: str = "lon") -> Column:
    """All four edges inclusive; NULL or NaN coordinates never match."""
    return (
        (F.col(lat) >= F.lit(box.lat_min))
        & (F.col(lat) <= F.lit(box.lat_max))
        & (F.col(lon) >= F.lit(box.lon_min))
        & (F.col(lon) <= F.lit(box.lon_max))
        & ~F.isnan(F.col(lat))
        & ~F.isnan(F.col(lon))
    )


def month_start(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}-01 00:00:00"


def next_month(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


def prev_month(year: int, month: int) -> tuple[int, int]:
    return (year - 1, 12) if month == 1 else (year, month - 1)


def in_month(c: str | Column, year: int, month: int) -> Column:
    """time in [first day 00:00, next month's first day 00:00)."""
    c = col(c)
    ny, nm = next_month(year, month)
    lo = ntz(month_start(year, month))
    hi = ntz(month_start(ny, nm))
    return (c >= lo) & (c < hi)


def target_month(run_date: str | Column) -> tuple[Column, Column]:
    """Year and month of the calendar month before a run date (day clipped)."""
    d = F.add_months(F.to_date(col(run_date)), -1)
    return F.year(d), F.month(d)


def era_of(ts: str | Column, eras: Sequence[Era] = DEFAULT_ERAS) -> Column:
    """Name of the era holding ``ts``, or NULL outside every era."""
    ts = col(ts)
    expr = None
    for era in eras:
        cond = (ts >= ntz(era.start)) & (ts < ntz(era.end))
        expr = F.when(cond, F.lit(era.name)) if expr is None else expr.when(cond, F.lit(era.name))
    return expr


def era_or_fail(ts: str | Column, eras: Sequence[Era] = DEFAULT_ERAS) -> Column:
    """Like :func:`era_of`, but a row outside every era fails the task."""
    ts = col(ts)
    return F.coalesce(
        era_of(ts, eras),
        F.raise_error(F.concat(F.lit("timestamp outside every era: "), ts.cast("string"))),
    )


def micros_of_second(ts: str | Column) -> Column:
    """Microseconds within the second, independent of the session time zone."""
    sec = F.date_part(F.lit("SECOND"), col(ts))
    return ((sec * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)).cast("int")


def timestamp_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when microseconds are not zero."""
    ts = col(ts)
    base = F.substring(ts.cast("string"), 1, 19)
    us = micros_of_second(ts)
    return F.when(ts.isNull(), F.lit(None)).when(us == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(us.cast("string"), 6, "0"))
    )


def hour_marks(ts: str | Column) -> Column:
    """An aggregate for the rows of one month: how many hours of the month they lie in.

    Rows as many as their hours are all at different times. This needs a few numbers a
    group, which can be gathered before any shuffle, where a distinct count needs every row.
    """
    hour = (F.dayofmonth(ts) - 1) * 24 + F.hour(ts)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hour % 64)
    words = [F.bit_or(F.when(F.floor(hour / 64) == i, bit)) for i in range(12)]
    return sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words[1:]), F.coalesce(F.bit_count(words[0]), F.lit(0)))
