"""Helpers for the Spark session and the shared checkpoint directory that holds intermediate data."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_JOB_SETTINGS = {
    # Recording the Python call site of every column makes plans ten times slower to build, and the
    # streaming jobs rebuild their plans for every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Number of active ``default_settings`` contexts using each (session, setting) pair.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def get_job_session(name: str) -> SparkSession:
    """Get or create the session configured by spark-submit."""
    return SparkSession.builder.appName(name).config(map=_JOB_SETTINGS).getOrCreate()


def get_local_session(
    name: str, cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    defaults = {
        SHUFFLE_PARTITIONS_SETTING: "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **_JOB_SETTINGS,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A streaming query keeps the settings that it started with."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for settings that aren't already set on the session.

    Contexts may overlap across threads. Each default is reference-counted and unset when its last context exits.
    """
    with _defaults_lock:
        applied = [
            name
            for name in defaults
            if _default_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in applied:
            if not _default_ref_counts[spark, name]:
                spark.conf.set(name, defaults[name])
            _default_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for name in applied:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up the ``spark.checkpoint.dir`` directory for ``DataFrame.checkpoint`` and return its path.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/roadwatch/{name}-{uuid.uuid4().hex[:12]}"
