"""Test the generic operators against brute-force reference implementations in plain Python."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random
from statistics import median_low

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.days import date_spine, expand_months
from ledgerloom.operators.graphs import connected_components, resolve_roots
from ledgerloom.operators.joins import lookup, skewed_lookup
from ledgerloom.operators.median import lower_median
from ledgerloom.operators.ranking import first_per_key, last_per_key, top_per_group
from ledgerloom.operators.sampling import stratified_sample
from ledgerloom.operators.sessions import with_session_start
from ledgerloom.operators.skew import build_hot_key_condition
from ledgerloom.operators.timeline import Timeline
from ledgerloom.period import Period
from tests.comparison import values


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and column names."""
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows))))
    )


def test_date_spine_includes_start_and_end_dates(spark):
    spine = date_spine(spark, Period(date(2024, 2, 28), date(2024, 3, 1)))
    assert values(spine) == [
        (date(2024, 2, 28),),
        (date(2024, 2, 29),),
        (date(2024, 3, 1),),
    ]


def test_expand_months_includes_partial_months(spark):
    months = expand_months(
        spark.range(1), F.lit(date(2023, 12, 31)), F.lit(date(2024, 2, 1))
    )
    assert values(months, "month") == [
        (date(2023, 12, 1),),
        (date(2024, 1, 1),),
        (date(2024, 2, 1),),
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None), (0, "zero"), (1, None)]),
        ("inner", [(0, "zero")]),
        ("anti", [(None,), (1,)]),
    ],
)
def test_lookup_does_not_match_null_join_keys(frame, how, expected):
    df = frame([(None,), (0,), (1,)], "key")
    lookup_df = frame([(None, "null"), (0, "zero")], "key", "name")
    assert values(lookup(df, lookup_df, "key", how=how)) == expected


@pytest.fixture
def lopsided(spark):
    """Return a skewed 900-row DataFrame in which the keys null and -1 each hold a third of the rows."""
    return spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key", "id"
    )


def test_hot_key_detection_runs_only_on_large_tables(lopsided, request):
    assert build_hot_key_condition(lopsided, "key") is None
    request.getfixturevalue("as_if_large")
    assert set(
        values(lopsided.where(build_hot_key_condition(lopsided, "key")), "key")
    ) == {(None,), (-1,)}
    assert build_hot_key_condition(lopsided, "id") is None


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("join", [skewed_lookup, lookup])
def test_skew_aware_join_matches_plain_join(frame, lopsided, as_if_large, join, how):
    lookup_df = frame(
        [(None, "null"), (-1, "hot"), (2, "cold"), (-5, "unused")], "key", "name"
    )
    assert values(join(lopsided, lookup_df, "key", how=how)) == values(
        lopsided.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_returns_ranked_top_n_rows(spark, limit):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 4998 + key - 2 * index, index + 1)
        for key in (0, 1)
        for index in range(limit)
    ]
    assert values(top_per_group(df, ["key"], [F.desc("id")], limit)) == sorted(expected)


def test_first_and_last_per_key_return_entire_rows(frame):
    df = frame(
        [(1, 5, 2, "middle"), (1, 5, 3, None), (1, 4, 9, "first")],
        "key",
        "time",
        "id",
        "text",
    )
    assert values(first_per_key(df, ["key"], ["time", "id"])) == [(1, 4, 9, "first")]
    assert values(last_per_key(df, ["key"], ["time", "id"])) == [(1, 5, 3, None)]


@pytest.mark.parametrize("weight", [None, "weight"])
def test_lower_median(frame, weight):
    rng = Random(0)
    rows = [
        (
            key,
            Decimal(rng.randrange(-3000, 3000) // rng.choice((1, 500))) / 1000,
            rng.randrange(1, 4),
        )
        for key in range(1, 40)
        for _ in range(key)
    ]
    expected = [
        (
            key,
            median_low(
                value
                for _, value, row_weight in group
                for _ in range(row_weight if weight else 1)
            ),
        )
        for key, group in groupby(rows, key=lambda row: row[0])
    ]
    df_with_nulls = frame(
        [*rows, (1, None, 1), (None, Decimal(1), 1)], "key", "value", "weight"
    )
    assert (
        values(lower_median(df_with_nulls, ["key"], "value", "median", weight))
        == expected
    )


def test_session_ends_only_when_inactivity_exceeds_gap(frame):
    rng = Random(0)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    expected = []
    for key in range(5):
        event_time = session_start = datetime(1969, 12, 31, 12)
        for _ in range(80):
            expected.append((key, event_time, session_start))
            idle_time = rng.choice(
                (timedelta(0), gap / 7, gap - epsilon, gap, gap + epsilon, 3 * gap)
            )
            event_time += idle_time
            session_start = event_time if idle_time > gap else session_start
    events = frame(expected, "key", "time")
    assert values(with_session_start(events, "key", "time", gap, "start")) == expected


@pytest.mark.parametrize("sliced", [True, False])
def test_timeline_result_is_identical_with_and_without_key_slicing(
    frame, request, sliced
):
    if sliced:
        request.getfixturevalue("as_if_large")
    rng, expected = Random(0), []
    for key, event_count in enumerate((400, 60, 5, 1)):
        markers = [time if rng.random() < 0.02 else None for time in range(event_count)]
        for time, marker in enumerate(markers):
            preceding = [
                None,
                *(other for other in markers[:time] if other is not None),
            ]
            following = [
                *(other for other in markers[time + 1 :] if other is not None),
                None,
            ]
            expected.append((key, time, marker, preceding[-1], following[0], time + 1))
    timeline = Timeline.of(frame(expected * 2, "key", "time", "mark"), "key", ["time"])
    assert (timeline.sliced is not None) == sliced
    annotated = (
        timeline.with_previous("earlier", "mark")
        .with_next("later", "mark")
        .with_position("position")
    )
    assert values(annotated.rows) == expected


@pytest.mark.parametrize("chain", [1, 4, 5, 6, 17, 18, 300])
def test_resolve_roots_handles_chains_and_cycles(frame, chain):
    parents = {node: node + 1 for node in range(chain)} | {
        -1: -2,
        -2: -3,
        -3: -1,
        -4: -1,
        -5: -4,
        -6: None,
        -7: -6,
    }

    def find_root_and_depth(node: int) -> tuple[int | None, int | None]:
        for depth in range(len(parents) + 1):
            if parents.get(node) is None:
                return node, depth
            node = parents[node]
        return None, None

    roots = resolve_roots(frame(parents.items(), "node", "parent"))
    assert values(roots) == sorted(
        (node, *find_root_and_depth(node)) for node in parents
    )


def test_connected_components_handles_long_paths_with_random_node_ids(frame):
    nodes = Random(0).sample(range(-200, 200), 400)
    paths = [nodes[:300], nodes[300:397], nodes[397:399]]
    edges = [edge for path in paths for edge in pairwise(path)] * 2 + [
        (nodes[-1], nodes[-1])
    ]
    expected = sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
    assert values(connected_components(frame(edges, "a", "b"))) == expected


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(3000).selectExpr("nullif(id % 3, 0) AS kind", "id DIV 6 AS value")
    sampled_rows = values(stratified_sample(df, "kind", 20, seed=7))
    assert Counter(
        (kind, stratum_size, weight) for kind, _, stratum_size, weight in sampled_rows
    ) == {(kind, 1000, 50.0): 20 for kind in (None, 1, 2)}
    assert (
        values(
            stratified_sample(df.orderBy(F.rand(1)).repartition(5), "kind", 20, seed=7)
        )
        == sampled_rows
    )
    assert values(stratified_sample(df, "kind", 20, seed=8)) != sampled_rows


def test_duplicate_rows_are_sampled_with_equal_probability(spark):
    num_strata, sample_size = 2000, 3
    # Each stratum has ten rows, five of which are duplicates with the value 5.
    df = spark.range(10 * num_strata).selectExpr(
        "id DIV 10 AS stratum", "least(id % 10, 5) AS value"
    )
    value_counts = Counter(
        value
        for (value,) in values(
            stratified_sample(df, "stratum", sample_size, seed=0), "value"
        )
    )
    expected_per_row = num_strata * sample_size / 10
    assert value_counts.total() == num_strata * sample_size
    assert [value_counts[value] for value in range(6)] == pytest.approx(
        [expected_per_row] * 5 + [5 * expected_per_row], rel=0.12
    )
