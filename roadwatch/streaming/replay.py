"""Replay a recorded feed through a streaming job to reproduce the output it would have published live.

The recording is staged as files, unchanged and in order, and moved to the input directory in a few deliveries.
The job stops after each delivery and resumes from its checkpoint, as it would after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from roadwatch.scaling.slicing import get_rows_per_task
from roadwatch.session import new_scratch_path
from roadwatch.sources.batch_tables import write_partitioned
from roadwatch.sources.locations import HadoopPath
from roadwatch.sources.report_files import write_lines
from roadwatch.streaming.file_feed import FileFeedJob
from roadwatch.streaming.job import StreamingJob

DEFAULT_DELIVERY_COUNT = 3

# A Parquet row group can't be split across tasks, so each file holds only a fraction of the per-task row limit.
_FILES_PER_TASK = 4


def replay[Job: StreamingJob](
    recording: DataFrame,
    job_type: Callable[..., Job],
    deliveries: int = DEFAULT_DELIVERY_COUNT,
    **settings: object,
) -> Job:
    """Run a new job over the entire recording in the shared scratch directory, and return the job.

    A file-feed job takes ``(file_id, line_no, line)`` rows, and a live-feed job takes archived reports.
    """
    spark = recording.sparkSession
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "replay"))
    staging_dir = scratch_dir / "staged"
    input_dir = scratch_dir / "inbox"
    job = job_type(spark, input_dir.path, (scratch_dir / "output").path, **settings)

    if isinstance(job, FileFeedJob):
        write_lines(
            _with_delivery_number(recording, "file_id", deliveries),
            staging_dir.path,
            "delivery",
        )
    else:
        reports = _with_delivery_number(recording, "received", deliveries)
        write_partitioned(
            reports,
            staging_dir.path,
            ["delivery"],
            maxRecordsPerFile=get_rows_per_task(spark) // _FILES_PER_TASK,
        )

    input_dir.create_folder()
    partition_names = [
        name
        for i in range(deliveries)
        if (staging_dir / (name := f"delivery={i}")).exists()
    ]
    for name in partition_names:
        (staging_dir / name).move_to(input_dir / name)
        job.run(final=name == partition_names[-1])
    return job


def _with_delivery_number(
    df: DataFrame, arrival_column: str, deliveries: int
) -> DataFrame:
    """Add a ``delivery`` number by approximate quantile of ``arrival_column``, keeping equal values together."""
    quantiles = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        df.agg(percentile_approx(arrival_column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return df.withColumn(
        "delivery",
        sum(
            ((col(arrival_column) > bound).cast("int") for bound in bounds or []),
            lit(0),
        ),
    )
