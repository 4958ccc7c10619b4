"""Check incident clusters, accident chains and racing groups on dense input against all-pairs reference results."""

import random
from collections import Counter
from itertools import permutations
from unittest.mock import Mock

import pytest
from pyspark.sql import Row

from roadwatch.operators import racing
from roadwatch.operators.incidents import incident_clusters, secondary_accident_chains
from roadwatch.operators.racing import racing_groups
from tests.support.frames import to_multiset, make_df

Stop = Row("vid", "xway", "seg", "dir", "pos", "time1", "time2")
STOP_SCHEMA = "vid long, xway long, seg int, dir int, pos int, time1 int, time2 int"


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(params=[0, 1])
def stops(request):
    rng = random.Random(request.param)
    positions = [mile * 1609 + offset for mile in range(-3, 5) for offset in (0, 1)]
    keys = {
        (
            rng.choice([0, 0, 1, 2, -3]),
            0,
            rng.randrange(2),
            rng.randrange(3),
            rng.choice(positions),
            rng.randrange(-40, 40),
        )
        for _ in range(300)
    }
    return [Stop(*key, key[-1] + rng.choice([0, 1, 2, 5, 17])) for key in sorted(keys)]


def test_incident_clusters_match_brute_force(spark, stops):
    edges = [
        (a, b)
        for a, b in permutations(stops, 2)
        if a.dir == b.dir
        and abs(a.pos - b.pos) <= 1609
        and a.time1 <= b.time1 <= a.time2
    ]
    expected = [
        (
            *stop[:6],
            *min((other.time1, other.vid, other.pos) for other in incident),
            max(other.time2 for other in incident),
            len(incident),
            len({other.vid for other in incident}),
        )
        for stop, incident in reference_components(stops, edges).items()
    ]
    assert to_multiset(
        incident_clusters(make_df(spark, stops, STOP_SCHEMA))
    ) == to_multiset(expected)


def test_secondary_accident_chains_match_brute_force(spark, stops):
    def find_parent(stop):
        candidates = [
            ((other.pos - stop.pos) * (1 if stop.dir == 0 else -1), other.time1, other)
            for other in stops
        ]
        blockers = [
            (metres_ahead, start_time, other)
            for metres_ahead, start_time, other in candidates
            if 1 <= metres_ahead <= 1609
            and other.vid != stop.vid
            and other.dir == stop.dir
            if start_time < stop.time1 <= other.time2
        ]
        return min(blockers)[-1] if blockers else None

    expected = []
    for stop in stops:
        chain = [stop]
        while parent := find_parent(chain[-1]):
            chain.append(parent)
        root = chain[-1]
        parent_vid = chain[1].vid if chain[1:] else None
        expected.append(
            (*stop[:6], parent_vid, len(chain) - 1, root.vid, root.pos, root.time1)
        )
    assert to_multiset(
        secondary_accident_chains(make_df(spark, stops, STOP_SCHEMA))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "few_passes", [0, 3, 100], ids=["all counted", "mixed", "all joined"]
)
def test_racing_groups_match_brute_force(spark, few_passes):
    rng = random.Random(8)
    vids = [
        rng.choice([0, rng.randrange(200), rng.randrange(200), rng.randrange(200)])
        for _ in range(400)
    ]
    alerts = {
        (vid, rng.randrange(2), rng.randrange(2), rng.randrange(-800, 800))
        for vid in vids
    }
    alerts |= {(vid, 5, 0, time) for vid in (300, 301, 302) for time in (0, 1000)} | {
        (303, 5, 0, 30),
        (303, 5, 0, 970),
    }
    alerts |= {
        (400, 6, 0, 0),
        (401, 6, 0, 0),
        (500, 7, 0, 0),
        (500, 7, 0, 60),
        (501, 7, 0, 30),
        (502, 7, 0, 31),
    }

    cooccurrences = Counter(
        (a[0], b[0])
        for a, b in permutations(alerts, 2)
        if a[0] != b[0] and a[1:3] == b[1:3] and abs(a[3] - b[3]) <= 30
    )
    edges = [pair for pair, count in cooccurrences.items() if count >= 2]
    degrees = Counter(vid for vid, _ in edges)
    expected = [
        (vid, degrees[vid], min(group), len(group))
        for vid, group in reference_components(degrees, edges).items()
    ]

    actual = racing_groups(
        make_df(spark, alerts, "vid long, xway long, dir int, time1 int"),
        few_passes=few_passes,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_dense_group_is_matched_once_despite_solo_alerts(spark, monkeypatch):
    group_alerts = [
        (vid, 0, 0, 1000 * lap + (vid * (lap + 1)) % 31)
        for vid in range(500)
        for lap in range(15)
    ]
    solo_alerts = [(vid, 1, 0, 100 * vid) for vid in range(500)]
    monkeypatch.setattr(
        racing, "with_component", spy := Mock(wraps=racing.with_component)
    )
    actual = racing_groups(
        make_df(
            spark, group_alerts + solo_alerts, "vid long, xway long, dir int, time1 int"
        )
    )
    assert to_multiset(actual) == to_multiset((vid, 499, 0, 500) for vid in range(500))
    _, edges = spy.call_args.args
    assert edges.count() == 0
