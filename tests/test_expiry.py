"""Test the read volume and edge cases of archive expiry. All reports are synthetic."""

from roadwatch.jobs.upkeep import RetainedArchive
from roadwatch.operators.upkeep import apply_retention_policy
from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.session import SHUFFLE_PARTITIONS_SETTING, setting
from tests.support.frames import to_multiset, make_df, report
from tests.support.tasks import capture_tasks


def test_detectors_share_one_archive_scan_but_run_in_separate_tasks(spark, tmp_path):
    old, recent = (
        [
            report(start + 30 * step, vid, pos=step * vid)
            for vid in range(500)
            for step in range(4)
        ]
        for start in (0, 1000)
    )
    archive = RetainedArchive(spark, tmp_path)
    archive.store(make_df(spark, old).union(make_df(spark, recent)))
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"):
        tasks = capture_tasks(spark, lambda: archive.expire(1000))

    assert to_multiset(archive.read()) == to_multiset(
        (*row, "accident") for row in old[:4]
    ) + to_multiset((*row, "recent") for row in recent)
    # Allow one full scan each to sample, shuffle and rewrite, plus one scan of the old rows for evidence.
    assert sum(task.rows_read for task in tasks) // len(old + recent) <= 4
    assert max(task.rows_from_shuffle for task in tasks) == len(old + recent)


def test_retention_preserves_duplicates_and_rows_not_known_to_be_expired(spark):
    stationary = [report(0, spd=95)] * 4
    speeding = [report(0, 2, spd=95)] * 2
    incomplete = [
        report(0, None, spd=95),
        report(0, xway=None, spd=95),
        report(0, lane=None),
    ]
    unexpired = [
        (*report(0, 3)[:-1], None, "recent"),
        (*report(0, 4), None),
        (*report(0, 5), "section"),
        *[(*report(0, None, delay=100), "recent")] * 2,
    ]
    rows = [(*row, "recent") for row in stationary + speeding + incomplete] + unexpired
    retained = apply_retention_policy(
        make_df(spark, rows, f"{ARCHIVE_SCHEMA}, kept_for string"), cutoff=100
    )
    evidence = [(*row, "accident") for row in stationary] + [
        (*row, "speeding") for row in speeding
    ]
    assert to_multiset(retained) == to_multiset(evidence + unexpired)
