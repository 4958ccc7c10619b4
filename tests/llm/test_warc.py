"""Tests for reading and writing WARC archives. All pages are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from roadwatch.llm.warc import ArchiveLayout, read_archive, read_manifest, write_archive
from roadwatch.llm.warc_format import build_compressed_record, read_records
from roadwatch.sources.locations import HadoopPath
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.frames import to_multiset, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUT = ArchiveLayout(shards=4, max_file_bytes=6000)
PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{-page_id}",
            generate_text(page_id) if page_id % 3 else generate_text(0),
        )
        for page_id in range(60)
    ),
    *((page_id, "http://example.org/same", "é" * 50) for page_id in (71, 70)),
    *((page_id, "http://example.org/small", "x" * 99) for page_id in (72, 73)),
    (74, None, None),
    (75, "", ""),
    (76, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (77, "http://example.org/long", generate_text(77, 50_000)),
    *[(78, None, generate_text(78))] * 3,
    (None, "http://example.org/", generate_text(1)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages = with_conflicting_columns(
        make_df(spark, PAGES, PAGE_SCHEMA), "payload", "shard"
    )
    write_archive(pages, str(archive_dir), LAYOUT)
    return archive_dir


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def expected_records():
    page_id_by_payload = {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        metadata = page_id, len(payload), sha256(payload).hexdigest()
        if len(payload) >= 100 and payload in page_id_by_payload:
            yield *metadata, "revisit", page_id_by_payload[payload], None
        else:
            page_id_by_payload[payload] = page_id
            yield *metadata, "response", None, payload


def test_round_trip_deduplicates_payloads(spark, archive):
    assert to_multiset(
        read_archive(spark, str(archive)).drop("url", "record_id", "file")
    ) == to_multiset(expected_records())


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = read_manifest(spark, str(archive)).collect()
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(content), sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert len(files) > len({row.shard for row in manifest}) == 4
    assert all(
        row.bytes <= LAYOUT.max_file_bytes or row.records == 1 for row in manifest
    )
    assert {path.name for path in archive.iterdir()} == {*files, "manifest"}

    records = [headers for name in files for headers, _ in read_records(archive / name)]
    urls = [
        url
        for headers in records
        if (url := headers.get("WARC-Target-URI", "")).startswith("http")
    ]
    assert urls == sorted(urls)
    records_by_id = {headers["WARC-Record-ID"]: headers for headers in records}
    assert len(records_by_id) == len(records)
    for revisit in (
        headers for headers in records if headers["WARC-Type"] == "revisit"
    ):
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_record_format_matches_warc_spec():
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha256:{sha256(b'ab').hexdigest()}\r\n"
    record = build_compressed_record({"WARC-Type": "resource", "Page-ID": None}, b"ab")
    assert (
        gzip.decompress(record).decode()
        == f"{header}Content-Length: 2\r\n\r\nab\r\n\r\n"
    )


def test_retry_after_crash_before_manifest_commit_writes_identical_files(
    spark, archive, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("simulated crash")

    pages = make_df(spark, PAGES[::-1], PAGE_SCHEMA).repartition(5)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="simulated"):
        patched.setattr(HadoopPath, "move_to", crash)
        write_archive(pages, tmp_path.as_uri(), LAYOUT)
    assert not (tmp_path / "manifest").exists()
    with pytest.raises(PythonException, match="another archive"):
        write_archive(pages.limit(1), tmp_path.as_uri(), LAYOUT)
    write_archive(pages, tmp_path.as_uri(), LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages, tmp_path.as_uri(), LAYOUT)


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_archive(make_df(spark, PAGES[:1], PAGE_SCHEMA), str(tmp_path))
    ((name, content),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(content[:-1])
    with pytest.raises(PythonException, match="the manifest says"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archive(make_df(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
