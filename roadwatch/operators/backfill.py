"""Change detection for backfills, which contain reports uploaded late from on-board unit storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from roadwatch.operators.reports import complete_reports
from roadwatch.schema import VERSION_ORDER

READING_KEY = ["vid", "time"]


def backfill_changes(archive: DataFrame, backfill: DataFrame) -> DataFrame:
    """Return the rows to upsert, keyed by vehicle and time, into an archive that has an ``origin`` column.

    Only archive rows whose key appears in the backfill matter, so prefilter a large archive to those keys.

    The latest complete upload of each reading is used. It is marked ``replaced`` if the live feed had delivered
    that reading (origin ``kept``), and ``added`` otherwise. Readings already backfilled with the same or a
    newer version are skipped, so backfills are idempotent and can be applied in any order.
    """
    version = struct("received", *VERSION_ORDER)
    latest_uploads = (
        complete_reports(backfill)
        .groupBy(*READING_KEY)
        .agg(F.max(version).alias("winner"))
    )
    archive_state = archive.groupBy(*READING_KEY).agg(
        F.max(when(col("origin") != "kept", version)).alias("applied"),
        bool_or(col("origin") != "added").alias("delivered"),
    )
    return (
        latest_uploads.join(archive_state, READING_KEY, "left")
        .where("applied IS NULL OR applied < winner")
        .selectExpr(
            *READING_KEY, "winner.*", "if(delivered, 'replaced', 'added') AS origin"
        )
    )
