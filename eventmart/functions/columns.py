"""Column expressions shared by batch and streaming code.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Time helpers assume the session time zone is UTC (see ``eventmart.session.prepare_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000

# Money is rounded to cents as an exact decimal before summing, so totals do not depend on
# row order the way float sums do; results leave as double.
MONEY = "decimal(28,2)"
MONEY_SUM = "decimal(38,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(millis: str | Column = "event_timestamp") -> Column:
    """Epoch milliseconds to an instant (``TIMESTAMP``)."""
    return F.timestamp_millis(col(millis))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(col(ts))


def utc_wall_clock(ts: str | Column) -> Column:
    """An instant as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return col(ts).cast("timestamp_ntz")


def floor_millis(millis: str | Column, unit_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_ms`` containing ``millis``."""
    m = col(millis)
    return m - F.pmod(m, F.lit(unit_ms))


def minute_start_ntz(millis: str | Column = "event_timestamp") -> Column:
    """UTC wall-clock start of the one-minute window containing an epoch-millisecond time."""
    return utc_wall_clock(F.timestamp_millis(floor_millis(millis, MINUTE_MS)))


def hour_start_ntz(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour, as wall clock."""
    return utc_wall_clock(F.date_trunc("hour", col(ts)))


def null_if_empty(c: str) -> Column:
    """Exactly '' becomes NULL; nothing is trimmed."""
    return F.nullif(F.col(c), F.lit("")).alias(c)


def cents(c: str | Column) -> Column:
    """A float amount rounded to two decimals as an exact decimal (NULL for NaN or infinity)."""
    return col(c).try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts rounded to cents, returned as double."""
    return F.sum(cents(c)).cast("double")


def line_value(price: str = "price", quantity: str = "quantity") -> Column:
    """price * quantity rounded to cents; a null factor makes the line 0."""
    value = (col(price).cast("double") * col(quantity)).try_cast(MONEY)
    return F.coalesce(value, F.lit(0).cast(MONEY))


def is_valid_event() -> Column:
    """The routing rule: an event needs both user_id and cart_total (empty strings pass)."""
    return F.col("user_id").isNotNull() & F.col("cart_total").isNotNull()


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Difference of two instants in seconds, as double (millisecond precision)."""
    return (F.unix_millis(col(end)) - F.unix_millis(col(start))) / F.lit(1000.0)
