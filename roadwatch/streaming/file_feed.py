"""Streaming jobs over a directory of report text files. Lines are processed in arrival order, however late."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import DataStreamWriter

from roadwatch.functions.measures import floor_to
from roadwatch.operators.alerts import (
    ACCIDENT,
    KINDS,
    SECTION,
    SPEEDING,
    relevant_lines_filter,
)
from roadwatch.operators.reports import malformed_lines, valid_reports
from roadwatch.operators.speeding import speeding_alerts
from roadwatch.rules import DEFAULT_RULES, Rules
from roadwatch.scaling.reuse import prefilter
from roadwatch.schema import LINE_ORDER, REPORT_FIELDS
from roadwatch.sources.alert_files import append_alerts, read_alerts
from roadwatch.sources.batch_tables import BatchTable
from roadwatch.sources.report_files import (
    QUARANTINE_SCHEMA,
    file_id,
    assign_line_numbers,
    parsed_scan,
    scan_lines,
)
from roadwatch.streaming.detectors import AccidentDetector, MicroBatch, SectionRadar
from roadwatch.streaming.job import END_OF_INPUT, FILE_OPTIONS, StreamingJob

_REPORT_SCHEMA = ", ".join(f"{name} int" for name in REPORT_FIELDS)


@dataclass(kw_only=True)
class FileFeedJob(StreamingJob):
    """Parses incoming lines once and writes malformed ones to ``<output_path>/quarantine``.

    With ``strict``, a malformed line fails the job before its micro-batch publishes any output. A job that
    depends on file order still processes a file that arrives after one with a higher id, and records it in
    ``<output_path>/late_files``.
    """

    strict: bool = False

    def __post_init__(self) -> None:
        self.quarantine = BatchTable(self.output / "quarantine", QUARANTINE_SCHEMA)
        self.late_files = BatchTable(
            self.output / "late_files",
            "file string, file_id bigint, arrived_after bigint",
        )

    @abstractmethod
    def _consume(self, batch_id: int, parsed: DataFrame, final: bool) -> None:
        """Process one micro-batch of ``parsed_scan`` rows."""

    def _source(self) -> DataFrame:
        return scan_lines(self.spark, self.input_path, streaming=True, **FILE_OPTIONS)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"lines": stream.writeStream.foreachBatch(self._process)}

    def _needed_lines(self) -> Column | None:
        return None

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        final = (
            self.holds_back
            and self._was_told_of_the_end
            and batch_df.where(END_OF_INPUT).count() > 0
        )
        lines = batch_df.where(f"NOT {END_OF_INPUT}").drop(END_OF_INPUT)
        with parsed_scan(lines, self.strict, self._needed_lines()) as parsed:
            self.quarantine.append(batch_id, malformed_lines(parsed))
            self._consume(batch_id, parsed, final)

    def _check_order(self, batch_id: int, parsed: DataFrame) -> int:
        """Record the micro-batch's out-of-order files and return its line count."""
        progress_dir = self.state / "greatest_file_id"
        max_seen_id = (
            progress_dir.get_json(f"{batch_id - 1}.json") if batch_id else -(2**63)
        )
        files = (
            parsed.groupBy("file")
            .count()
            .withColumns({"file_id": file_id(), "arrived_after": lit(max_seen_id)})
        )
        line_count, min_id, max_id = files.agg(
            F.sum("count"), F.min("file_id"), F.max("file_id")
        ).first()
        if line_count and min_id < max_seen_id:
            self.late_files.append(batch_id, files.where("file_id < arrived_after"))
        progress_dir.put_json(
            f"{batch_id}.json", max(max_seen_id, max_id) if line_count else max_seen_id
        )
        return line_count or 0


@dataclass(kw_only=True)
class FileAlerts(FileFeedJob):
    """Runs the selected detectors and appends their alerts as CSV files to ``<output_path>/<kind>``."""

    kinds: Sequence[str] = KINDS
    rules: Rules = DEFAULT_RULES

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.kinds or not set(self.kinds) <= set(KINDS):
            raise ValueError(f"kinds must be some of {KINDS}, got {self.kinds}")
        self.kinds = tuple(kind for kind in KINDS if kind in self.kinds)
        detectors = {
            SECTION: SectionRadar(self.handovers, self.rules.section),
            ACCIDENT: AccidentDetector(
                self.handovers, self.state / "history", self.rules.run_length
            ),
        }
        self._detectors = {
            kind: detector for kind, detector in detectors.items() if kind in self.kinds
        }

    @property
    def holds_back(self) -> bool:
        return SECTION in self.kinds

    def result(self) -> DataFrame:
        return read_alerts(self.spark, self.output_path, self.kinds)

    def _needed_lines(self) -> Column | None:
        return relevant_lines_filter(self.kinds, self.rules)

    def _consume(self, batch_id: int, parsed: DataFrame, final: bool) -> None:
        if SPEEDING in self.kinds:
            append_alerts(
                speeding_alerts(parsed, self.rules.speed_limit_mph),
                SPEEDING,
                self.output,
                batch_id,
            )
        if self._detectors:
            line_count = self._check_order(batch_id, parsed)
            batch = MicroBatch(
                batch_id,
                valid_reports(assign_line_numbers(parsed)),
                line_count,
                LINE_ORDER,
                final,
            )
            for kind, detector in self._detectors.items():
                append_alerts(detector.advance(batch), kind, self.output, batch_id)


@dataclass(kw_only=True)
class ReportLoader(FileFeedJob):
    """Appends every valid line to the typed table ``<output_path>/reports``. No file is loaded twice."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self._table = BatchTable(self.output / "reports", _REPORT_SCHEMA)

    def result(self) -> DataFrame:
        return self._table.read()

    def _consume(self, batch_id: int, parsed: DataFrame, final: bool) -> None:
        self._table.append(batch_id, valid_reports(parsed))


@dataclass(kw_only=True)
class DistinctReportLoader(FileFeedJob):
    """Appends deduplicated reports to ``<output_path>/reports``, each with the id of the first file containing it.

    Reports are deduplicated against the table itself, so duplicates are detected however late they arrive and no
    state store has to hold the whole feed. The table is partitioned into intervals of ``block_s`` seconds. A
    micro-batch reads only the partitions its reports fall in, and shuffles only the stored reports that may match.
    """

    block_s: int = 900

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = f"{_REPORT_SCHEMA}, first_file_id bigint, block_start bigint"
        self._table = BatchTable(
            self.output / "reports", schema, partitions=["block_start"]
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("block_start")

    def stored_among(self, reports: DataFrame) -> DataFrame:
        """Return the stored reports that match a row in ``reports``, possibly with a few false positives."""
        # Safe to collect: usually a handful of partitions, and at most a few million for 32-bit timestamps.
        partitions = reports.agg(collect_set(floor_to("time", self.block_s))).first()[0]
        return prefilter(
            self._table.read().where(col("block_start").isin(partitions)),
            reports.select(*REPORT_FIELDS),
        )

    def _consume(self, batch_id: int, parsed: DataFrame, final: bool) -> None:
        self._check_order(batch_id, parsed)
        reports = valid_reports(assign_line_numbers(parsed))
        deduplicated = reports.groupBy(*REPORT_FIELDS).agg(
            F.min("file_id").alias("first_file_id")
        )
        new_reports = deduplicated.join(
            self.stored_among(valid_reports(parsed)), [*REPORT_FIELDS], "left_anti"
        )
        new_reports = new_reports.withColumn(
            "block_start", floor_to("time", self.block_s)
        )
        self._table.append(batch_id, new_reports.hint("rebalance", "block_start"))
