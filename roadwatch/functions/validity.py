"""Validation expressions for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from roadwatch.functions.measures import elapsed
from roadwatch.schema import REPORT_FIELDS


def is_complete() -> Column:
    """Check whether all eight report fields are non-null."""
    return expr(" AND ".join(f"`{field}` IS NOT NULL" for field in REPORT_FIELDS))


def arrived_within(delay_s: int | Column) -> Column:
    """Check whether the report was received between 0 and ``delay_s`` seconds (inclusive) after its event time."""
    return elapsed("time", "received").between(0, delay_s)


def rejection_reason(delay_s: int) -> Column:
    """Return the reason a live job rejects the report, or null if it is complete and on time."""
    return (
        when(~is_complete() | col("received").isNull(), "incomplete")
        .when(col("received") < col("time"), "postdated")
        .when(~arrived_within(delay_s), "late")
    )
