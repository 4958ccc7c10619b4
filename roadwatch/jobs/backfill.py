"""Persisted report and alert archives, updated incrementally as backfills arrive.

Each step writes only its changes, in one atomic batch, and derives the remaining work from the stored
tables. An interrupted run can be resumed from any point by rerunning it. Concurrent runs are not supported.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from roadwatch.functions.measures import floor_to
from roadwatch.functions.validity import is_complete
from roadwatch.operators.alerts import (
    ACCIDENT,
    KINDS,
    SECTION,
    SPEEDING,
    detect_alerts,
    differing_counts,
    format_alerts,
)
from roadwatch.operators.backfill import READING_KEY, backfill_changes
from roadwatch.operators.reports import complete_reports
from roadwatch.rules import DEFAULT_RULES, Rules, Section
from roadwatch.scaling.reuse import materialize, prefilter
from roadwatch.scaling.slicing import split_off_oversized_keys
from roadwatch.schema import (
    ARCHIVE_SCHEMA,
    PASSAGE_KEY,
    REPORT_FIELDS,
    TIME_ORDER,
    TRACK_KEY,
)
from roadwatch.sources.batch_tables import BatchTable, KeyedTable
from roadwatch.sources.locations import HadoopPath

# An alert depends only on the reports that match it on these key columns.
_SCOPE_KEYS = {SPEEDING: READING_KEY, SECTION: TRACK_KEY, ACCIDENT: PASSAGE_KEY}


class _BaseArchive:
    def __init__(self, table: KeyedTable) -> None:
        self._table = table

    def exists(self) -> bool:
        return self._table.next_number() > 0

    def compact(self) -> None:
        """Rewrite the table with its changes merged in, so that reads are plain scans again."""
        self._table.compact()

    def _apply(self, changes: DataFrame) -> None:
        if not changes.isEmpty():
            self._table.upsert(self._table.next_number(), changes)


class ReportArchive(_BaseArchive):
    """Reports tagged with their ``origin``: ``kept`` from the live feed, or ``replaced`` or ``added`` by a backfill.

    The table is partitioned by event-time hour, and a merge reads only the partitions that its backfill affects.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        base_dir = HadoopPath(spark, path)
        schema = f"{ARCHIVE_SCHEMA}, origin string, hour_start bigint"
        super().__init__(
            KeyedTable(
                base_dir / "reports", schema, READING_KEY, partitions=["hour_start"]
            )
        )
        self._set_aside = BatchTable(base_dir / "set_aside", ARCHIVE_SCHEMA)
        self._replaced = BatchTable(base_dir / "replaced", ARCHIVE_SCHEMA)

    def create(self, reports: DataFrame) -> None:
        """Create the archive from the live feed's unmodified reports."""
        self._table.create(
            reports.withColumns({"origin": lit("kept"), "hour_start": _hour_bucket()})
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("hour_start")

    def merge(self, backfill: DataFrame) -> None:
        """Upsert a backfill, quarantining its incomplete rows and saving replaced rows to a history table."""
        incomplete = materialize(
            backfill.where(~is_complete())
            .to(self._set_aside.schema)
            .exceptAll(self.set_aside())
        )
        if not incomplete.isEmpty():
            self._set_aside.append(self._set_aside.next_number(), incomplete)
        existing = materialize(self.touched_by(backfill))
        changes = materialize(
            backfill_changes(existing, backfill).withColumn(
                "hour_start", _hour_bucket()
            )
        )
        if not changes.isEmpty():
            self._replaced.append(
                self._replaced.next_number(),
                existing.join(changes, READING_KEY, "left_semi"),
            )
            self._apply(changes)

    def touched_by(self, backfill: DataFrame) -> DataFrame:
        """Return the stored rows that match the backfill's reading keys. May include a few false positives."""
        reading_keys = complete_reports(backfill).select(*READING_KEY)
        # Safe to collect: there are usually only a few hours, and 32-bit seconds span at most 1.2 million.
        hours = reading_keys.agg(collect_set(_hour_bucket())).first()[0]
        return prefilter(
            self._table.read().where(col("hour_start").isin(hours)), reading_keys
        )

    def set_aside(self) -> DataFrame:
        """Return the backfill rows quarantined for a missing field."""
        return self._set_aside.read()

    def replaced(self) -> DataFrame:
        """Return the row versions replaced by backfills. Retrying an interrupted merge may leave duplicates."""
        return self._replaced.read()


class AlertArchive(_BaseArchive):
    """Distinct alert lines with their occurrence counts (``copies``), and the rules that produced them.

    A refresh also stores each changed line's ``count_before``, so ``<path>/changes`` is a durable changelog of
    retractions and additions.
    """

    _LINE = ("kind", "value", "vid", "scope")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "kind string, value string, vid bigint, scope bigint, copies bigint, count_before bigint"
        self._folder = HadoopPath(spark, path)
        super().__init__(KeyedTable(self._folder, schema, ["kind", "value"]))

    @property
    def rules(self) -> Rules:
        config = self._folder.get_json("rules.json")
        return Rules(**config | {"section": Section(**config["section"])})

    def create(self, reports: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        """Run the detectors over all reports and store the resulting alerts."""
        self._folder.put_json("rules.json", asdict(rules))
        if self.rules != rules:
            raise ValueError(f"{self._folder.path} was begun with {self.rules}")
        line_counts = (
            self._lines(reports).groupBy(*self._LINE).agg(count("*").alias("copies"))
        )
        self._table.create(line_counts.withColumn("count_before", lit(0)))

    def refresh(self, changed_reports: DataFrame, reports: DataFrame) -> DataFrame:
        """Recompute alerts for the scopes of the changed reports, and return the lines whose count changed.

        ``changed_reports`` holds both the old and new versions, and ``reports`` is the full archive. The same
        prefilter is applied to reports and stored alerts, so a false-positive scope produces no changes.
        """
        scopes = materialize(
            changed_reports.select(
                explode(array(*map(_scope_hash, KINDS))).alias("scope")
            )
        )
        kind_scopes = array(
            *(
                struct(lit(kind).alias("kind"), _scope_hash(kind).alias("scope"))
                for kind in KINDS
            )
        )
        scoped_reports = materialize(
            prefilter(reports.select(*REPORT_FIELDS, inline(kind_scopes)), scopes).drop(
                "scope"
            )
        )
        new_alerts = self._lines(
            scoped_reports, is_for=lambda kind: col("kind") == kind
        )
        old_alerts = prefilter(self._table.read(), scopes)
        changes = materialize(
            differing_counts(
                self._LINE, count_before=old_alerts, count_after=new_alerts
            )
        )
        self._apply(changes.withColumnRenamed("count_after", "copies"))
        return changes.drop("vid", "scope")

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .where("copies > 0")
            .select("kind", "value", "vid", "copies")
        )

    def _lines(
        self,
        reports: DataFrame,
        is_for: Callable[[str], Column] = lambda kind: lit(True),
    ) -> DataFrame:
        """Run each detector on the reports matching ``is_for(kind)``, and union the formatted alert lines."""
        rules = self.rules
        detections = [
            (SPEEDING, detect_alerts(reports.where(is_for(SPEEDING)), SPEEDING, rules))
        ]
        # A passage never spans tracks, so the section and accident detectors can share one grouping by track.
        detections += [
            (
                kind,
                detect_alerts(
                    part.grouped.where(is_for(kind)),
                    kind,
                    rules,
                    max_key_rows=part.max_key_rows,
                ),
            )
            for part in split_off_oversized_keys(
                complete_reports(reports), TRACK_KEY, TIME_ORDER
            )
            for kind in (SECTION, ACCIDENT)
        ]
        lines = (
            format_alerts(alerts.withColumn("scope", _scope_hash(kind)), kind, "scope")
            for kind, alerts in detections
        )
        return reduce(DataFrame.unionByName, lines)


def create_store(reports: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Write reports to ``<path>/archive`` and their alerts to ``<path>/alerts``. The rules are saved with the store."""
    report_archive, alert_archive = _open_store(reports.sparkSession, path)
    if alert_archive.exists():
        raise FileExistsError(f"{path} already holds a store")
    if not report_archive.exists():
        report_archive.create(reports)
    alert_archive.create(report_archive.read(), rules)


def apply_backfill(backfill: DataFrame, path: str) -> DataFrame:
    """Merge a backfill into a store, refresh its alerts, and return the alert lines to retract and add."""
    report_archive, alert_archive = _open_store(backfill.sparkSession, path)
    if not alert_archive.exists():
        raise FileNotFoundError(f"{path} holds no store")
    report_archive.merge(backfill)
    new_versions = complete_reports(backfill).to(report_archive.replaced().schema)
    old_versions = report_archive.replaced().join(
        new_versions, READING_KEY, "left_semi"
    )
    return alert_archive.refresh(
        new_versions.unionByName(old_versions), report_archive.read()
    )


def compact_store(spark: SparkSession, path: str) -> None:
    """Compact the accumulated backfills in both tables. This also runs automatically once enough build up."""
    for archive in _open_store(spark, path):
        archive.compact()


def _open_store(spark: SparkSession, path: str) -> tuple[ReportArchive, AlertArchive]:
    return ReportArchive(spark, f"{path}/archive"), AlertArchive(
        spark, f"{path}/alerts"
    )


def _hour_bucket() -> Column:
    return floor_to("time", 3600)


def _scope_hash(kind: str) -> Column:
    return xxhash64(lit(kind), *_SCOPE_KEYS[kind])
