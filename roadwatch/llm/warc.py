"""Read and write web pages as a sharded WARC archive.

Pages are range-partitioned into shards and sorted by URL. One task writes each shard, rolling over to a new file
based on compressed size. Headers, ids and digests all derive from the pages, so the same pages and arguments
produce byte-identical output regardless of input partitioning or task retries.

Each file is written under a temporary name and renamed once complete. The manifest is committed last, and readers
open only the files it lists. Executors access storage through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import file_digest, sha256
from itertools import count, groupby
from operator import itemgetter
from os.path import abspath
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lit,
    min_by,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.tables import range_index, shuffle_partitions, stored
from roadwatch.llm.texts import CHUNK_BYTES, chunk_slices, text_bytes
from roadwatch.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    NO_TARGET,
    build_compressed_record,
    build_http_header,
    read_records,
    record_id,
    split_http,
    target_uri,
)
from roadwatch.sources.locations import HadoopPath

MANIFEST = "manifest"

_SORT_KEY = ("url", "page_id", "payload_digest")
_SAMPLES_PER_SHARD = 40
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size, deduplication and timestamp settings for an archive.

    ``shards`` defaults to the session's shuffle partitions. A file exceeds ``max_file_bytes`` only if a single
    page does. Payloads below ``min_revisit_bytes`` are never deduplicated. ``date`` is the WARC-Date of every record.
    """

    shards: int | None = None
    max_file_bytes: int = 128 << 20
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages_df: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)`` and return the manifest. Other columns are ignored.

    Identical payloads are deduplicated: the page with the smallest id is written as a ``response`` and the rest as
    ``revisit`` records that refer to it. Null ids sort last, ties are broken by URL, and a duplicate row becomes a
    revisit of its first copy. Null html is written as an empty payload, and empty input produces an empty manifest.
    Raises ``FileExistsError`` if the directory already has a manifest, but a failed run is safe to retry.
    """
    spark = pages_df.sparkSession
    archive_dir = HadoopPath(pages_df.sparkSession, path)
    if (archive_dir / MANIFEST).exists():
        raise FileExistsError(f"{path} already holds an archive")
    archive_dir.create_folder()
    records_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_bytes("html").alias("payload"),
    ).withColumns(
        {"payload_digest": sha2("payload", 256), "payload_bytes": F.length("payload")}
    )
    index_df = stored(records_df.drop("payload"))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in chunk_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(path, shard, shard_rows, layout)), _MANIFEST_SCHEMA
            )

    manifest_df = _build_sorted_shards(records_df, index_df, layout).mapInArrow(
        write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    staging_dir = archive_dir.draft()
    manifest_df.repartition(1).sortWithinPartitions("file").write.json(staging_dir.path)
    staging_dir.move_to(archive_dir / MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file in a committed archive, with its name, shard, page record count, size and SHA-256."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        (HadoopPath(spark, path) / MANIFEST).path
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page record. A file size, record count or digest mismatch fails the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload`` is null and
    ``refers_to`` is the id of the page that stores it. ``url`` is percent-encoded as in the WARC header, and is
    null if the input URL was null or empty.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            for row in _read_file(path, entry):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + len(row["payload"] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest_df = read_manifest(spark, path).repartitionById(
        shuffle_partitions(spark), "shard"
    )
    return manifest_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _build_sorted_shards(
    records_df: DataFrame, index_df: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Partition the records into sorted shards and set ``original`` on each revisit.

    Duplicates are detected on the index, then unioned with the pages as marker rows so payloads are shuffled only once.
    """
    bounds = _shard_bounds(
        index_df, layout.shards or shuffle_partitions(records_df.sparkSession)
    )
    shard = range_index(
        struct(*_SORT_KEY),
        bounds,
        "struct<url: string, page_id: long, payload_digest: string>",
    )
    combined_df = records_df.unionByName(
        _find_duplicate_payloads(index_df, layout), allowMissingColumns=True
    )
    combined_df = combined_df.withColumns(
        {"shard": shard, "is_page": col("payload").isNotNull()}
    )
    running_window = (
        Window.partitionBy("shard", *_SORT_KEY)
        .orderBy("is_page")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = combined_df.repartitionById(len(bounds) + 1, "shard").withColumns(
        {
            "original": first("original").over(running_window),
            "copy": count_if("is_page").over(running_window),
        }
    )
    is_original = (col("original") == struct("page_id", "url")) & (col("copy") == 1)
    pages_df = annotated_df.where("is_page").withColumn(
        "original", when(~is_original, col("original"))
    )
    return pages_df.sortWithinPartitions("shard", *_SORT_KEY)


def _find_duplicate_payloads(index_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the sort key of each page with a duplicated payload, along with the ``original`` page that stores it."""
    eligible_df = index_df.where(
        col("payload_bytes") >= layout.min_revisit_bytes
    ).select(*_SORT_KEY)
    first_page = min_by(
        struct("page_id", "url"), struct(col("page_id").isNull(), "page_id", "url")
    )
    originals_df = eligible_df.groupBy("payload_digest").agg(
        first_page.alias("original"), F.count("*").alias("pages")
    )
    return eligible_df.join(
        stored(originals_df.where(col("pages") > 1).drop("pages")), "payload_digest"
    )


def _shard_bounds(index_df: DataFrame, num_shards: int) -> list[dict]:
    """Compute range boundaries for shards of roughly equal size, using deterministic hash-based sampling."""
    weight = col("payload_bytes") + _HEADER_BYTES
    stride = (index_df.agg(F.sum(weight)).first()[0] or 0) // (
        num_shards * _SAMPLES_PER_SHARD
    ) + 1
    sample_df = (
        index_df.where(pmod(xxhash64(*_SORT_KEY), lit(stride)) < weight)
        .select(*_SORT_KEY)
        .distinct()
    )
    keys = sorted(
        sample_df.collect(),
        key=lambda key: [(value is not None, value) for value in key],
    )
    split_indices = sorted(
        {len(keys) * shard // num_shards for shard in range(1, num_shards)} - {0}
    )
    return [keys[split_index].asDict() for split_index in split_indices]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_shard(
    path: str, shard: int, pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[dict]:
    """Write the shard's files, yielding each file's manifest entry once it is committed."""
    fs, archive_dir = _resolve_filesystem(path)
    records = (_build_page_record(page, layout.date) for page in pages)
    record = next(records)
    for file_index in count():
        filename = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        staging_path = f"{archive_dir}/_{filename}.{uuid.uuid4().hex}.open"
        info_record = _build_info_record(filename, layout.date)
        digest = sha256(info_record)
        size = len(info_record)
        num_records = 0
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            file.write(info_record)
            while record and (
                not num_records or size + len(record) <= layout.max_file_bytes
            ):
                file.write(record)
                digest.update(record)
                size, num_records = size + len(record), num_records + 1
                record = next(records, None)
        _commit_file(fs, staging_path, f"{archive_dir}/{filename}", digest.digest())
        yield {
            "file": filename,
            "shard": shard,
            "records": num_records,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }
        if record is None:
            return


def _commit_file(
    fs: FileSystem, staging_path: str, final_path: str, digest: bytes
) -> None:
    """Move a staged file to its final path. A file from an earlier attempt is kept, but its digest must match."""
    if not fs.get_file_info(final_path).is_file:
        fs.move(staging_path, final_path)
        return
    fs.delete_file(staging_path)
    with fs.open_input_file(final_path) as existing_file:
        if file_digest(existing_file, sha256).digest() != digest:
            raise FileExistsError(f"{final_path} belongs to another archive")


def _build_info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(
        headers, b"software: roadwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(
            date, page["page_id"], page["url"], digest, page["copy"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = build_http_header(page["payload_bytes"])
    if not original:
        return build_compressed_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(
            date, original["page_id"], original["url"], digest, 1
        ),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return build_compressed_record(headers | revisit_headers, http_header)


def _read_file(path: str, entry: dict) -> Iterator[dict]:
    fs, archive_dir = _resolve_filesystem(path)
    num_records = 0
    with fs.open_input_file(f"{archive_dir}/{entry['file']}") as file:
        if file.size() != entry["bytes"]:
            raise ValueError(
                f"{entry['file']} has {file.size()} bytes, but the manifest says {entry['bytes']}"
            )
        for headers, block in read_records(file):
            if headers["WARC-Type"] != "warcinfo":
                num_records += 1
                yield _parse_page_record(headers, block) | {"file": entry["file"]}
    if num_records != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {num_records} pages, but the manifest says {entry['records']}"
        )


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    length, payload = split_http(block)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (length, digest) != (len(payload), sha256(payload).hexdigest()):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} doesn't match its headers"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "url": (
            None
            if headers["WARC-Target-URI"] == NO_TARGET
            else headers["WARC-Target-URI"]
        ),
        "record_id": headers["WARC-Record-ID"],
        "payload": payload if is_response else None,
    }
