"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first, for 'yy-MMM' labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_status(c: Column | str, value: str) -> Column:
    """Exact status test (case and spaces matter); NULL status is false."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def hour_label(hour: Column | str) -> Column:
    """Hour 0-23 as a two-digit 12-hour clock: '12 AM' for 0, '07 PM' for 19.

    Built from the integer hour, never from date_format, so a wall-clock
    time is never shifted through the session time zone.
    """
    h = col(hour)
    twelve = ((h + F.lit(11)) % F.lit(12)) + F.lit(1)
    suffix = F.when(h < 12, F.lit(" AM")).otherwise(F.lit(" PM"))
    return F.concat(F.lpad(twelve.cast("string"), 2, "0"), suffix)


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' label of a timestamp or date; NULL stays NULL."""
    t = col(ts)
    return F.when(
        t.isNotNull(),
        F.concat(F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(t).cast("string"), 2, "0")),
    )


def short_year_month(ts: Column | str) -> Column:
    """'yy-MMM' label such as '24-Jan'; NULL stays NULL."""
    t = col(ts)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(
        F.lpad((F.year(t) % F.lit(100)).cast("string"), 2, "0"),
        F.lit("-"),
        F.element_at(months, F.month(t)),
    )


def address_token(location: Column | str, position: int) -> Column:
    """Comma-separated token ``position`` (from 1) with outer spaces trimmed.

    A missing token is NULL; an empty one is ''.
    """
    return F.trim(F.try_element_at(F.split(col(location), ","), F.lit(position)))


def area(location: Column | str) -> Column:
    """A customer's area: the first token of the address."""
    return address_token(location, 1)


def city(location: Column | str) -> Column:
    """A customer's city: the third token of the address."""
    return address_token(location, 3)


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integral quotient truncated toward zero; NULL when the divisor is 0 or NULL."""
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, F.call_function("div", n, d))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean that truncates toward zero (-3.5 gives -3), as an int."""
    return int_div(total, count).cast("int")


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    *,
    scale: int = 1,
    places: int = 2,
    precision: int = 12,
) -> Column:
    """round(numerator * scale / denominator, places), halves away from zero.

    Computed exactly in decimal integer arithmetic, so a quotient that lands
    on a half is never rounded twice.  NULL when the denominator is 0 or NULL.
    The result is decimal(precision, places).
    """
    n = col(numerator).cast("decimal(38,6)") * F.lit(scale * 10**places)
    d = col(denominator).cast("decimal(38,6)")
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-places))
    value = signed.cast("decimal(38,0)") * unit
    return F.when(d != 0, value.cast(f"decimal({precision},{places})"))


def percentage(part: Column | str, whole: Column | str, *, precision: int = 5) -> Column:
    """100 * part / whole to two places, halves away from zero."""
    return rounded_ratio(part, whole, scale=100, places=2, precision=precision)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds; 0 on no rows."""
    return F.count(F.when(condition, F.lit(1)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds; NULL if none."""
    return F.sum(F.when(condition, col(value)))


def wall_clock(moment: dt.datetime) -> Column:
    """A literal timestamp without zone.

    It is made from text: a Python datetime would pass through the zones of
    the machine and the session on its way.
    """
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
