"""Read and write headerless text files with one position report per line.

Files are ordered by id: the ``N`` of an enclosing ``file_id=N`` directory, falling back to the first
number in the file name, then to 0. Files that share an id are treated as parts of one file, in natural
sort order of their paths. Large files are split across tasks like any other input.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    try_url_decode,
    when,
)

from roadwatch.functions.text import natural_sort_key
from roadwatch.operators.reports import parse_reports, valid_reports
from roadwatch.scaling.reuse import cached, prepare_lookup_table, materialize
from roadwatch.schema import LINE_ORDER, REPORT_FIELDS

QUARANTINE_SCHEMA = "file string, bad_field int, line string"

_BYTE_ORDER_MARK = "\ufeff"

# File extensions that Hadoop recognises as compressed.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def scan_lines(
    spark: SparkSession, path: str, streaming: bool = False, **options: str | int
) -> DataFrame:
    """Read every ``line`` under a path, with its ``file``, input ``split``, and the file and line sizes in bytes."""
    reader = spark.readStream if streaming else spark.read
    # Split on line feeds only. A carriage return is treated as whitespace within the line.
    return (
        reader.options(**options)
        .text(str(path), lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "value AS line",
            "_metadata.file_size AS file_bytes",
            "octet_length(value) + 1 AS line_bytes",
        )
    )


def read_reports(
    spark: SparkSession, path: str, streaming: bool = False, strict: bool = False
) -> DataFrame:
    """Read valid reports as eight typed columns, in batch or streaming mode. With ``strict``, fail on invalid lines.

    A plain streaming read can't detect a leading byte-order mark (BOM). ``ReportLoader`` and the other jobs do.
    """
    lines_df = scan_lines(spark, path, streaming)
    if not streaming:
        lines_df = _with_byte_order_marks(
            lines_df, _find_files_with_byte_order_mark(lines_df)
        )
    return valid_reports(parse_reports(lines_df, strict)).select(*REPORT_FIELDS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read report files as ``(file_id, line_no, line)`` rows."""
    scanned = scan_lines(spark, path)
    lines_df = _with_byte_order_marks(
        scanned, _find_files_with_byte_order_mark(scanned)
    )
    return assign_line_numbers(materialize(lines_df)).select(*LINE_ORDER, "line")


def write_lines(lines_df: DataFrame, path: str, *parent_cols: str) -> None:
    """Write lines in the layout read by ``read_lines``. Large files are written in parallel as consecutive parts.

    ``parent_cols`` adds partition columns above ``file_id``. Their values must not decrease as ``file_id`` increases.
    """
    partition_cols = [*parent_cols, "file_id"]
    sorted_df = lines_df.repartitionByRange(*LINE_ORDER).sortWithinPartitions(
        *parent_cols, *LINE_ORDER
    )
    sorted_df.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(
        str(path), lineSep="\n"
    )


def with_split_row_index(scanned: DataFrame) -> DataFrame:
    """Add a ``row`` index that is consecutive within each split. Apply it before reordering or filtering the scan.

    A retried task reads the same splits in the same order, so the index is stable across retries.
    """
    return scanned.withColumn("row", monotonically_increasing_id())


@contextmanager
def parsed_scan(
    scanned: DataFrame, strict: bool, needed: Column | None = None
) -> Iterator[DataFrame]:
    """Index, parse and cache the lines, optionally filtered by ``needed``. Only malformed lines keep their raw text."""

    def parse(lines_df: DataFrame) -> DataFrame:
        parsed_df = parse_reports(lines_df, strict).withColumn(
            "line", expr("if(bad_field IS NULL, NULL, line)")
        )
        return parsed_df if needed is None else parsed_df.where(needed)

    with cached(parse(with_split_row_index(scanned))) as parsed_df:
        bom_splits_df = _find_files_with_byte_order_mark(
            parsed_df if needed is None else scanned
        )
        if bom_splits_df is None:
            yield parsed_df
            return
    with cached(parse(_with_byte_order_marks(scanned, bom_splits_df))) as parsed_df:
        yield parsed_df


def file_id() -> Column:
    """Extract the file id from the path in the ``file`` column."""
    id_text = coalesce(
        nullif(regexp_extract(_decoded_path(), r"/file_id=(-?\d+)/", 1), lit("")),
        regexp_extract(_decoded_path(), r"(\d+)[^/]*$", 1),
    )
    return coalesce(id_text.try_cast("long"), lit(0))


def assign_line_numbers(indexed_df: DataFrame) -> DataFrame:
    """Convert ``file, split, row`` to ``file_id, line_no``, using per-split row counts to avoid sorting the lines.

    The input is read twice, so it must be cached or materialized: a second scan might produce different splits.
    """
    running_window = Window.partitionBy("file_id").orderBy(
        natural_sort_key(_decoded_path()), "file", "split"
    )
    offsets_df = (
        indexed_df.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .withColumn("file_id", file_id())
        .select(
            "file",
            "split",
            "file_id",
            (F.sum("lines").over(running_window) - col("last_row")).alias("shift"),
        )
    )
    numbered_df = indexed_df.join(
        prepare_lookup_table(offsets_df), ["file", "split"]
    ).withColumn("line_no", expr("row + shift"))
    return numbered_df.drop("file", "split", "row", "shift", "file_bytes", "line_bytes")


def _decoded_path() -> Column:
    """URL-decode ``file`` so that digits in percent-escapes aren't mistaken for part of the name."""
    return coalesce(try_url_decode(replace("file", lit("+"), lit("%2B"))), "file")


def _find_files_with_byte_order_mark(lines_df: DataFrame) -> DataFrame | None:
    """Return the first ``(file, split)`` of each file that starts with a BOM, or ``None`` if there are none.

    Spark's reader strips a leading BOM, so the line sizes total three bytes less than the file size, or two
    if there is no trailing line feed. Compressed files are skipped because their sizes aren't comparable.
    """
    missing_bytes = F.max("file_bytes") - F.sum("line_bytes")
    has_bom = when(~col("file").rlike(_COMPRESSED_SUFFIX_PATTERN), missing_bytes).isin(
        2, 3
    )
    files_df = lines_df.groupBy("file").agg(has_bom.alias("has_mark")).where("has_mark")
    files_df = files_df.select("file", lit(0).alias("split"))
    return None if files_df.isEmpty() else prepare_lookup_table(files_df)


def _with_byte_order_marks(
    scanned: DataFrame, bom_splits_df: DataFrame | None
) -> DataFrame:
    """Apply ``with_split_row_index`` and restore the BOM on the first line of each split in ``bom_splits_df``."""
    indexed_df = with_split_row_index(scanned)
    if bom_splits_df is None:
        return indexed_df
    is_first = row_number().over(Window.partitionBy("file").orderBy("row")) == 1
    line = when(is_first, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(col("line"))
    restored_df = indexed_df.join(
        bom_splits_df, bom_splits_df.columns, "left_semi"
    ).withColumn("line", line)
    return restored_df.unionByName(
        indexed_df.join(bom_splits_df, bom_splits_df.columns, "left_anti")
    )
