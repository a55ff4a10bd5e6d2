"""Tests for graph and conversation operators against plain Python reference results, using synthetic messages."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest

from crewhouse.errors import ConvergenceError
from crewhouse.operators import exchanges, network
from tests.support import utc_datetime, make_df, collect_sorted_rows

PAIRS_SCHEMA = "sender bigint, receiver bigint"
CONTACTS_SCHEMA = f"{PAIRS_SCHEMA}, messages bigint, flagged bigint"
MESSAGES_SCHEMA = (
    f"msg_offset bigint, sent_at timestamp, {PAIRS_SCHEMA}, flagged boolean"
)
START = utc_datetime("2024-03-05T00:00")


def test_conflict_groups_span_chain_and_hub_and_ignore_one_way_edges(spark):
    chain = random.Random(7).sample(range(-5, 75), 80)
    edges = [
        *itertools.pairwise(chain),
        *[(200, neighbor) for neighbor in range(150, 190)],
    ]
    flagged_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [*edges, *edges, *[(b, a) for a, b in edges], (chain[0], 200), (300, 301)],
    )
    degrees = Counter(itertools.chain(*edges))
    expected = [
        (emp_id, *((-5, 80) if emp_id < 100 else (150, 41)), degree)
        for emp_id, degree in degrees.items()
    ]
    groups_df = network.find_conflict_groups(flagged_df)
    assert collect_sorted_rows(
        groups_df, "emp_id", "group_id", "group_size", "opponents"
    ) == sorted(expected)


def test_shortest_hops_handle_cycles_and_break_ties_by_lowest_source_id(spark):
    edges_df = make_df(
        spark,
        PAIRS_SCHEMA,
        [
            (1, 3),
            (3, 4),
            (2, 4),
            (2, 3),
            (4, 5),
            (5, 3),
            (5, 1),
            (2, 1),
            (6, 1),
            (1, 3),
        ],
    )
    hops_df = network.compute_shortest_hops(
        make_df(spark, "emp_id bigint", [(1,), (2,), (9,)]), edges_df
    )
    assert collect_sorted_rows(hops_df) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 1, 2),
        (5, 2, 2),
        (9, 0, 9),
    ]


def test_influence_matches_pagerank_with_sharded_hub(spark):
    rng = random.Random(8)
    weights = Counter(
        [(0, neighbor) for neighbor in range(1, 30)]
        + [tuple(rng.sample(range(20), 2)) for _ in range(60)]
    )
    sent_counts = Counter(sender for sender, _ in weights.elements())
    scores = [1 / 30] * 30
    for _ in range(5):
        contributions = [
            sum(score for emp_id, score in enumerate(scores) if not sent_counts[emp_id])
            / 30
        ] * 30
        for (sender, receiver), message_count in weights.items():
            contributions[receiver] += (
                scores[sender] * message_count / sent_counts[sender]
            )
        scores = [0.15 / 30 + 0.85 * contribution for contribution in contributions]
    contacts_df = make_df(
        spark,
        CONTACTS_SCHEMA,
        [
            (*pair, message_count, message_count)
            for pair, message_count in weights.items()
        ],
    )
    actual = collect_sorted_rows(
        network.influence(contacts_df, iterations=5, links_per_shard=4)
    )
    assert actual == [
        (emp_id, pytest.approx(score), sent_counts[emp_id])
        for emp_id, score in enumerate(scores)
    ]


def test_community_detection_recovers_teams_despite_noise_heavy_edges_and_hub(spark):
    rng = random.Random(9)
    teams = [range(first_id, first_id + 10) for first_id in range(0, 60, 10)]
    weights = Counter(tuple(rng.sample(team, 2)) for team in teams for _ in range(300))
    weights.update(tuple(rng.sample(range(60), 2)) for _ in range(100))
    weights.update({(emp_id, emp_id + 1): 60 for emp_id in range(0, 60, 2)})
    weights.update({(999, emp_id): 40 for emp_id in range(60)} | {(500, 501): 1})
    contacts_df = make_df(
        spark,
        CONTACTS_SCHEMA,
        [(*pair, count, count * (pair[0] == 500)) for pair, count in weights.items()],
    )
    communities = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            network.detect_communities(contacts_df),
            "emp_id",
            "community_id",
            "flag_rate",
        )
    }
    assert [communities[emp_id] for emp_id in range(60)] == [
        (team[0], 0.0) for team in teams for _ in team
    ]
    assert communities[500] == communities[501] == (500, 1.0)


def test_community_detection_converges_or_raises(spark):
    # The minimum label propagates one edge per iteration.
    chain_df = make_df(
        spark, CONTACTS_SCHEMA, [(emp_id, emp_id + 1, 1, 0) for emp_id in range(12)]
    )
    assert (
        collect_sorted_rows(
            network.detect_communities(chain_df), "community_id", "members"
        )
        == [(0, 13)] * 13
    )
    with pytest.raises(ConvergenceError):
        network.detect_communities(chain_df, max_iterations=2)


def test_randomized_updates_alone_resolve_label_oscillation(spark, monkeypatch):
    monkeypatch.setattr(network, "COIN_FROM_ITERATION", 0)
    contacts_df = make_df(
        spark, CONTACTS_SCHEMA, [(1, 2, 8, 0), (1, 3, 1, 0), (2, 3, 1, 0)]
    )
    assert (
        collect_sorted_rows(network.detect_communities(contacts_df), "community_id")
        == [(1,)] * 3
    )


def test_empty_network_returns_empty_results(spark):
    empty_df = make_df(spark, CONTACTS_SCHEMA, [])
    assert collect_sorted_rows(network.find_conflict_groups(empty_df)) == []
    assert collect_sorted_rows(network.influence(empty_df, iterations=2)) == []
    assert collect_sorted_rows(network.detect_communities(empty_df)) == []
    assert (
        collect_sorted_rows(
            network.compute_shortest_hops(make_df(spark, "emp_id bigint", []), empty_df)
        )
        == []
    )


def test_thirty_minute_conversation_gap_and_one_hour_reply_window_are_inclusive(spark):
    times = [
        START + timedelta(seconds=second) for second in (0, 0, 1800, 3600, 5400.000001)
    ]
    directions = [(1, 2), (2, 1), (1, 2), (2, 1), (2, 1)]
    rows = [
        (n, time, *pair, True)
        for n, (time, pair) in enumerate(zip(times, directions, strict=True))
    ]
    messages_df = make_df(spark, MESSAGES_SCHEMA, rows)
    conversations_df = exchanges.merge_conversations(
        exchanges.build_partial_conversations(messages_df)
    )
    assert collect_sorted_rows(conversations_df) == [
        (1, 2, times[0], times[3], 4, 4),
        (1, 2, times[4], times[4], 1, 1),
    ]
    reply_pairs = collect_sorted_rows(
        exchanges.match_replies(messages_df, messages_df),
        "first_offset",
        "reply_offset",
    )
    assert reply_pairs == [(0, 3), (1, 2), (2, 3)]


def test_repeated_targeting_matches_rolling_seven_day_counts(spark):
    rng = random.Random(10)
    week = timedelta(hours=168)
    pairs = [(1, 2)] * 20 + list(itertools.permutations(range(6), 2))
    rows = [
        (n, START + timedelta(hours=84 * rng.randrange(9)), *rng.choice(pairs), True)
        for n in range(300)
    ]
    expected = []
    for pair in sorted(set(pairs)):
        times = [row[1] for row in rows if row[2:4] == pair]
        rolling_counts = {
            time: sum(time - week < other_time <= time for other_time in times)
            for time in times
        }
        if alert_times := [
            time for time, count in rolling_counts.items() if count >= 3
        ]:
            expected.append(
                (*pair, len(times), max(rolling_counts.values()), min(alert_times))
            )
    assert 0 < len(expected) < len(set(pairs))
    assert (
        collect_sorted_rows(
            exchanges.detect_repeated_targeting(make_df(spark, MESSAGES_SCHEMA, rows))
        )
        == expected
    )
