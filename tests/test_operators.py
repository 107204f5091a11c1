"""Test the generic operators against plain Python reference implementations."""

import itertools
import random
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tarmac.operators import periods, running, similarity
from tarmac.operators.calendar import Calendar
from tarmac.operators.components import connected_components
from tarmac.operators.pagerank import pagerank
from tarmac.operators.similarity import find_similar_pairs
from tarmac.operators.snapshots import (
    build_current_rows,
    prune_snapshots,
    merge_current,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.feeds import at_midnight, day

SNAPSHOT = st.dictionaries(
    st.sampled_from("abcdefgh"), st.sampled_from(["x", "y", None])
)


def make_snapshots_df(spark, snapshots: dict[int, dict]):
    rows = [
        (key, value, day(n))
        for n, snapshot in snapshots.items()
        for key, value in snapshot.items()
    ]
    return spark.createDataFrame(
        rows * 2, "key string, value string, snapshot_date date"
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 9), SNAPSHOT, min_size=3), st.integers(0, 9))
def test_two_batch_merge_matches_applying_snapshots_sequentially(
    spark, snapshots, split
):
    expected = {}
    for day_offset, snapshot in sorted(snapshots.items()):
        now = at_midnight(day_offset)
        for key, (value, is_active, _, inserted_at, _) in expected.items():
            if is_active and key not in snapshot:
                expected[key] = (value, False, day(day_offset), inserted_at, now)
        for key, value in snapshot.items():
            expected[key] = (
                value,
                True,
                None,
                expected[key][3] if key in expected else now,
                now,
            )

    df = make_snapshots_df(spark, snapshots)
    calendar = Calendar(map(day, snapshots))
    initial_dates = calendar.between(last=day(split))
    incremental_dates = calendar.after(day(split))
    existing_df = build_current_rows(
        df.filter(initial_dates.holds()), "key", initial_dates
    )
    updates_df = build_current_rows(
        df.filter(incremental_dates.holds()),
        "key",
        incremental_dates,
        tie_break=["value"],
    )
    merged_df = merge_current(existing_df, updates_df, "key", incremental_dates)
    assert_same_rows(merged_df, [(key, *state) for key, state in expected.items()])


def test_pruning_keeps_attributes_only_for_latest_snapshot_per_key(spark):
    days_by_key = {
        "stays": range(9),
        "leaves": range(5),
        "returns": [1, 2, 8],
        "once": [3],
        "new": [8],
    }
    snapshots = {
        n: {key: f"v{n}" for key in days_by_key if n in days_by_key[key]}
        for n in range(9)
    }
    df = make_snapshots_df(spark, snapshots)
    calendar = Calendar(map(day, snapshots))
    pruned_df = prune_snapshots(df, df.drop("value"), "key", calendar)
    latest_rows = [
        (key, f"v{max(days)}", day(max(days))) for key, days in days_by_key.items()
    ]
    assert_same_rows(pruned_df.dropna().distinct(), latest_rows)
    expected = map(tuple, build_current_rows(df, "key", calendar, ["value"]).collect())
    assert_same_rows(
        build_current_rows(pruned_df, "key", calendar, ["value"]), expected
    )


@pytest.fixture(scope="module")
def long_history() -> dict[int, dict]:
    """Generate snapshots spanning more than two bitmasks, with varying change rates per key."""
    rng = random.Random(7)
    states = dict.fromkeys("abcdef", "x")
    snapshots = {}
    for day_offset in sorted(rng.sample(range(200), 2 * periods.MASK_BITS + 9)):
        for rate, key in enumerate(states):
            if rng.random() < rate**2 / 25:
                states[key] = rng.choice(["x", None, "absent"])
        snapshots[day_offset] = {
            key: value for key, value in states.items() if value != "absent"
        }
    return snapshots


def test_consecutive_identical_rows_merge_into_one_version(spark, long_history):
    days = [*map(day, long_history), None]
    expected = []
    for key in "abcdef":
        states = [snapshot.get(key, "absent") for snapshot in long_history.values()]
        runs = [
            list(run)
            for _, run in itertools.groupby(range(len(states)), states.__getitem__)
        ]
        active_runs = [run for run in runs if states[run[0]] != "absent"]
        expected += [
            (key, states[run[0]], version, days[run[0]], days[run[-1] + 1])
            for version, run in enumerate(active_runs, start=1)
        ]
    df = make_snapshots_df(spark, long_history)
    partial_periods_df = periods.build_partial_periods(
        df, "key", ["value"], Calendar(days[:-1])
    )
    assert_same_rows(
        periods.merge_adjacent_periods(partial_periods_df, "key", ["value"]), expected
    )


def test_key_churn_matches_set_differences(spark, long_history):
    expected = []
    previous_keys = set()
    seen_keys = set()
    for day_offset, snapshot in long_history.items():
        keys = set(snapshot)
        counts = map(
            len,
            (
                keys - previous_keys,
                keys - seen_keys,
                previous_keys - keys,
                keys,
                seen_keys | keys,
            ),
        )
        expected.append((day(day_offset), *counts))
        previous_keys, seen_keys = keys, seen_keys | keys
    calendar = Calendar(map(day, long_history))
    actual_df = periods.compute_key_churn(
        make_snapshots_df(spark, long_history), "key", calendar
    )
    assert_same_rows(actual_df, expected)


def test_running_aggregates_accumulate_across_buckets(spark):
    rng = random.Random(3)
    rows = [
        (key, position, rng.randrange(-9, 9))
        for key in ("a", None)
        for position in rng.sample(range(-3000, 3000), 60)
    ]
    expected = []
    for key, position, value in rows:
        group = [(p, v) for k, p, v in rows if k == key]
        window_values = [v for p, v in group if p <= position]
        expected.append(
            (
                key,
                position,
                value,
                sum(window_values),
                min(window_values),
                sum(v for _, v in group),
            )
        )
    actual_df = running.add_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        running.log_scale_bucket(col("place"), per_doubling=2),
        ["place"],
        {"total": running.total("value"), "least": running.running_min("value")},
        overall={"grand_total": "total"},
    )
    assert_same_rows(actual_df, expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(200)] + [(n, 399) for n in range(300, 399)]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(90)]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    min_node_by_label = {
        label: min(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert {
        node: min_node_by_label[label] for node, label in labels.items()
    } == brute_force.components(edges)


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 1000), (2, 4), (1, 4)])
def test_similarity_join_finds_all_pairs_regardless_of_bucket_size(
    spark, max_edits, crowd
):
    rng = random.Random(11)
    words = {"".join(rng.choices("aé😀", k=rng.randrange(8))) for _ in range(160)}
    texts = {(1, word) for word in words} | {
        (2, f"common start {word}") for word in words
    }
    texts |= {(3, "x" * 300 + suffix) for suffix in ("", "y", "yzw")}
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in itertools.combinations(sorted(texts), 2)
        if block == other_block
        and (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]
    texts_df = spark.createDataFrame(sorted(texts), "block int, text string")
    actual = find_similar_pairs(texts_df, ["block"], max_edits, crowd).collect()
    assert_same_rows(
        [(block, *sorted([a, b]), edits) for block, a, b, edits in actual], expected
    )


def test_similarity_join_stops_splitting_when_buckets_do_not_shrink(spark, monkeypatch):
    split_spy = Mock(wraps=similarity._cut)
    monkeypatch.setattr(similarity, "_cut", split_spy)
    monkeypatch.setattr(similarity, "TILE_SIZE", 16)
    texts_df = spark.range(40).selectExpr(
        "1 AS block", "repeat('ab c', 500) || chr(48 + id) AS text"
    )
    assert find_similar_pairs(texts_df, ["block"]).count() == 780
    assert split_spy.call_count == 2


@pytest.mark.parametrize("damping", [0.85, 0.3])
def test_pagerank_matches_linear_system_solution(spark, damping):
    sink_edges = [("b", "d", 1)]
    disconnected_edges = [("x", "y", 2), ("y", "x", 9)]
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("s", "a", 4)]
    edges += sink_edges + disconnected_edges
    edges_df = spark.createDataFrame(edges, "source string, target string, weight int")
    actual = dict(pagerank(edges_df, damping, 1e-7).collect())
    expected = brute_force.pagerank(edges, damping)
    assert actual == pytest.approx(expected, rel=1e-6)
