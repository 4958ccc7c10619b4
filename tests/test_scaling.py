"""Check the distributed primitives against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, when

from roadwatch.scaling import reuse
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.graphs import connected_components, find_roots
from roadwatch.scaling.ranges import (
    ANY_SPAN_BUCKET_WIDTHS,
    as_of_join,
    group_seconds_by_span,
    assign_time_blocks,
)
from roadwatch.scaling.slicing import MIN_SLICE_ROWS_SETTING, SLICE
from roadwatch.scaling.timeline import Timeline, following, previous
from roadwatch.session import setting
from tests.support.frames import to_multiset, make_df, physical_plan
from tests.support.rough_tables import INT_MAX, INT_MIN


@pytest.fixture(params=["whole keys", "sliced keys", "sliced copies"])
def sequences(request, spark):
    """Return a timeline of ``(key, at, value)`` rows and the sorted ``(at, value)`` pairs for each key."""
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 0, 1, 1, at]), at, 2 if 100 < at < 200 else rng.randrange(3))
        for at in range(-5, 400)
    ]
    if request.param == "sliced copies":
        rows += [(0, 300, 1)] * 200
    if request.param != "whole keys":
        request.getfixturevalue("tiny_slices")
    rng.shuffle(rows)
    timeline = Timeline.of(
        make_df(spark, rows, "key int, at int, value int"),
        ["key"],
        ["at", "value"],
        reach=3,
    )
    assert timeline.is_sliced == (request.param != "whole keys")
    return timeline, {
        key: [row[1:] for row in group]
        for key, group in groupby(sorted(rows), lambda row: row[0])
    }


def test_lag_and_lead(sequences):
    timeline, by_key = sequences
    actual = timeline.with_previous("at").with_following("at").rows
    expected = []
    for key, sequence in by_key.items():
        times = [None] * 3 + [at for at, _ in sequence] + [None]
        expected += [(key, *times[start : start + 5]) for start in range(len(sequence))]
    assert to_multiset(
        actual.select(
            "key", *(previous("at", offset) for offset in (3, 2, 1, 0)), following("at")
        )
    ) == to_multiset(expected)


def test_running_aggregates(sequences):
    timeline, by_key = sequences
    sparse_col = when(col("at") % 50 == 0, col("at"))
    actual = (
        timeline.with_running_sum(sum=col("value"))
        .with_running_max(max=sparse_col)
        .with_earlier_max(before=sparse_col)
        .rows
    )
    expected = []
    for key, sequence in by_key.items():
        maxima = list(
            accumulate(
                [None, *sequence], lambda acc, row: acc if row[0] % 50 else row[0]
            )
        )
        sums = accumulate(value for _, value in sequence)
        expected += [
            (key, at, *aggregates)
            for (at, _), *aggregates in zip(sequence, sums, maxima[1:], maxima)
        ]
    assert to_multiset(
        actual.select("key", "at", "sum", "max", "before")
    ) == to_multiset(expected)


def test_runs_are_numbered_and_aggregated_across_slices(sequences):
    timeline, by_key = sequences
    runs = timeline.with_previous("value").summarize_runs(
        "run",
        continues=previous("value") == col("value"),
        size=run.count(),
        first_even=run.first("at", col("at") % 2 == 0),
        end=run.last("at"),
    )
    expected = []
    for key, sequence in by_key.items():
        for run_id, (_, group) in enumerate(
            groupby(sequence, lambda row: row[1]), start=1
        ):
            times = [at for at, _ in group]
            expected.append(
                (
                    key,
                    run_id,
                    len(times),
                    next((at for at in times if at % 2 == 0), None),
                    times[-1],
                )
            )
    assert to_multiset(runs) == to_multiset(expected)


def test_lag_after_filter_raises(spark):
    timeline = Timeline.of(spark.range(5), (), ["id"], reach=1)
    with pytest.raises(ValueError, match="before any filter"):
        timeline.where(col("id") > 1).with_previous("id")


@pytest.mark.parametrize(
    "order",
    ["id", "id % 5", "0"],
    ids=["distinct rows", "five seconds", "copies of one row"],
)
def test_window_partition_size_is_bounded_for_skewed_key(spark, order):
    total_rows = 300_000
    df = spark.range(total_rows).selectExpr(
        "if(id % 3 = 0, 0, id DIV 50) AS key", f"{order} AS at"
    )
    with setting(spark, MIN_SLICE_ROWS_SETTING, "1000"):
        slice_sizes = (
            Timeline.of(df, ["key"], ["at"], reach=1).rows.groupBy("key", SLICE).count()
        )
    max_slice_rows, output_rows = slice_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert output_rows == total_rows
    assert max_slice_rows < total_rows / 16


def test_key_is_sliced_by_row_count_regardless_of_file_size(spark, tmp_path):
    spark.range(2_000_000).selectExpr("0 AS key", "id DIV 1000 AS at").write.parquet(
        str(tmp_path / "rows")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert Timeline.of(
        spark.read.parquet(str(tmp_path / "rows")), ["key"], ["at"], reach=1
    ).is_sliced


@pytest.mark.parametrize(
    ("words", "most_extra"),
    [(1 << 20, 0), (64, 2500)],
    ids=["roomy filter", "crowded filter"],
)
def test_bloom_prefilter_splits_rows_without_false_negatives(
    spark, monkeypatch, words, most_extra
):
    monkeypatch.setattr(reuse, "_BLOOM_WORDS", words)
    df = spark.range(10_000)
    keys = spark.range(0, 10_000, 10).selectExpr("int(id) AS id")
    accepted, rejected = (
        {row.id for row in reuse.prefilter(df, keys, keep).collect()}
        for keep in (True, False)
    )
    assert rejected == set(range(10_000)) - accepted
    assert set(range(0, 10_000, 10)) <= accepted
    assert len(accepted) <= 1000 + most_extra


def test_as_of_join(spark, tiny_slices):
    rng = random.Random(4)
    left = [(rng.randrange(3), rng.randrange(-5, 60)) for _ in range(200)]
    right = [(rng.randrange(2), rng.randrange(50), row_id) for row_id in range(40)]
    joined = as_of_join(
        make_df(spark, left, "key int, at int"),
        make_df(spark, right, "key int, at int, id int"),
        ["key"],
        "at",
        "mark",
    )
    expected = [
        (
            key,
            at,
            max(
                (row for row in right if row[0] == key and row[1] <= at), default=[None]
            )[-1],
        )
        for key, at in left
    ]
    assert to_multiset(joined.select("key", "at", "mark.id")) == to_multiset(expected)


@pytest.fixture
def spans_and_instants():
    rng = random.Random(5)
    bounds = [
        (
            start := rng.randrange(-600, 600),
            start + rng.choice([0, 1, 7, 255, 256, 70_000]),
        )
        for _ in range(60)
    ]
    spans = [
        (span_id, *span)
        for span_id, span in enumerate([*bounds, (INT_MIN, INT_MAX), (10**6, 10**6)])
    ]
    return spans, {*rng.sample(range(-700, 700), 150), *bounds[0], INT_MIN, INT_MAX}


def test_group_seconds_by_span_matches_brute_force(spark, spans_and_instants):
    spans, timestamps = spans_and_instants
    grouped = group_seconds_by_span(
        make_df(spark, spans, "id int, start long, end long"),
        make_df(spark, [(at,) for at in timestamps], "time int"),
        (),
        col("start"),
        col("end"),
        ANY_SPAN_BUCKET_WIDTHS,
    )
    expected = {
        span_id: sorted(at for at in timestamps if start <= at <= end)
        for span_id, start, end in spans
    }
    assert (
        dict(
            grouped.agg(sort_array(collect_list("time"))).drop("start", "end").collect()
        )
        == expected
    )


def test_timestamp_shares_exactly_one_block_with_each_covering_span(
    spark, spans_and_instants
):
    spans, timestamps = spans_and_instants
    span_blocks, timestamp_blocks = assign_time_blocks(
        make_df(spark, [*spans, (-1, 5, 4)], "id int, start long, end long"),
        make_df(spark, [(at, at) for at in timestamps], "time int, at int"),
    )
    expected = [
        (span_id, at)
        for span_id, start, end in spans
        for at in timestamps
        if start <= at <= end
    ]
    assert to_multiset(
        span_blocks.join(timestamp_blocks, ["level", "block"]).select("id", "time")
    ) == to_multiset(expected)


def test_connected_components_on_long_chain_star_and_pairs(spark):
    groups = [
        range(10_000, 60_000),
        range(1000, 1200),
        *(range(start, start + 2) for start in range(-20, -2, 2)),
    ]
    edges = [
        (node, node + 1) for group in (groups[0], *groups[2:]) for node in group[:-1]
    ]
    edges += [(1100, node) for node in groups[1]] + edges[:5] + [(7777, 7777)]
    labels = connected_components(make_df(spark, edges, "a long, b long"))
    members = labels.groupBy("component").agg(collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in members.collect()) == sorted(
        map(list, groups)
    )


def test_find_roots_on_deep_and_wide_trees(spark):
    deep, wide = range(1, 20_000), range(-50, -1)
    edges = [(node, node - 1) for node in deep] + [(node, -1) for node in wide]
    expected = [(node, 0, node) for node in deep] + [(node, -1, 1) for node in wide]
    assert to_multiset(
        find_roots(make_df(spark, edges, "node long, parent long"))
    ) == Counter(expected)


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(reuse, "MAX_BROADCAST_ROWS", 10)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = spark.range(100).join(
            reuse.prepare_lookup_table(spark.range(rows)), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
        assert joined.count() == rows
