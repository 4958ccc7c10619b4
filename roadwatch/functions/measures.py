"""Time, distance and speed expressions. Inputs can be any 32-bit value, so arithmetic is 64-bit to avoid overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, when

from roadwatch.rules import MPH_PER_METRE_PER_SECOND, SPEED_LIMIT_MPH


def wide(value: Column | str) -> Column:
    """Cast the column to a 64-bit integer."""
    return (col(value) if isinstance(value, str) else value).cast("long")


def floor_to(value: Column | str, step: int | Column) -> Column:
    """Round ``value`` down (towards negative infinity) to a multiple of ``step``."""
    value = wide(value)
    return value - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int | Column) -> Column:
    """Floor-divide ``value`` by a positive divisor using exact integer arithmetic."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``."""
    return wide(end) - wide(start)


def distance(pos1: Column | str, pos2: Column | str) -> Column:
    """Return the distance in metres between two positions."""
    return F.abs(wide(pos2) - wide(pos1))


def average_mph(metres: Column, seconds: Column) -> Column:
    """Return the average speed in mph, or null if ``seconds`` is not positive."""
    return when(seconds > 0, metres / seconds * MPH_PER_METRE_PER_SECOND)


def direction_sign() -> Column:
    """Return 1 when traffic moves towards increasing positions (``dir`` 0), otherwise -1."""
    return when(col("dir") == 0, 1).otherwise(-1)


def signed_position() -> Column:
    """Return ``pos`` signed so that it increases in the direction of travel."""
    return wide("pos") * direction_sign()


def is_speeding(limit_mph: int = SPEED_LIMIT_MPH) -> Column:
    """Check whether the reported speed is strictly above the limit."""
    return col("spd") > limit_mph
