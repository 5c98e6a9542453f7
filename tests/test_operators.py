"""Test the generic operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.dedup import earliest_per_key, latest_per_key
from strata.operators.history import build_daily_history, lookup_as_of
from strata.operators.joins import flag_key_exists, having_key, lacking_key, lookup
from strata.operators.ordered import running_totals
from strata.operators.pairs import find_frequent_pairs
from strata.operators.sessions import merge_sessions, build_partial_sessions
from strata.quality.reconciliation import summarise_ledgers
from tests.compare import collect_sorted
from tests.exports import create_df

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 1, 0, 0, 0, 1)
VERSIONS = [
    (1, "z", True, EARLY),
    (1, None, None, LATE),
    (2, "a", False, EARLY),
    (2, "a", True, EARLY),
    (2, None, True, EARLY),
    (3, "\uff5e", None, EARLY),
    (3, "\U0001f4e6", None, EARLY),
    (3, "\U0001f4e6", None, EARLY),
    (4, "z", None, None),
    (4, "a", None, EARLY),
    (None, "keyless", None, LATE),
]


@pytest.fixture
def many_slices(settings):
    """Disable AQE coalescing so that small inputs span partitions as a large table would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("order", [list, reversed])
@pytest.mark.parametrize("choose, first", [(latest_per_key, 1), (earliest_per_key, 0)])
def test_dedup_keeps_one_whole_row_per_key_regardless_of_input_order(
    spark, order, choose, first
):
    df = create_df(
        spark, "id int, label string, flag boolean, at timestamp", order(VERSIONS)
    )
    assert collect_sorted(choose(df, "id", "at")) == [
        VERSIONS[index] for index in (first, 3, 6, 9)
    ]


def test_joins_do_not_match_null_keys(spark):
    df = create_df(
        spark, "id int, code string", [(1, "a"), (2, "A"), (3, None), (4, "a")]
    )
    lookup_df = create_df(
        spark, "code string, name string", [("a", "known"), (None, "nameless")]
    )
    codes = lookup_df.select("code")
    joined_rows = collect_sorted(lookup(df, lookup_df, "code"))
    assert joined_rows == [
        (1, "a", "known"),
        (2, "A", None),
        (3, None, None),
        (4, "a", "known"),
    ]
    assert collect_sorted(having_key(df, codes.union(codes)), "id") == [(1,), (4,)]
    assert collect_sorted(lacking_key(df, codes), "id") == [(2,), (3,)]
    assert collect_sorted(
        flag_key_exists(df, "code", codes, "ok").filter("NOT ok"), "id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("count", [0, 3, 500])
def test_running_totals_across_partitions(spark, many_slices, count):
    amounts = random.Random(count).choices(range(-5, 2**33), k=count)
    df = create_df(spark, "place int, amount bigint", enumerate(amounts)).repartition(3)
    running_df, totals = running_totals(df, ["place"], {"so_far": F.col("amount")})
    assert collect_sorted(running_df, "place", "so_far") == list(
        enumerate(accumulate(amounts))
    )
    assert totals == {"so_far": sum(amounts)}


def test_ledger_continuity_is_checked_across_partitions(spark, many_slices):
    rng = random.Random(1)
    quantities = [1, 2, None]
    transactions = [
        (
            rng.choice([0, 0, 0, 0, 1, txn_id % 9]),
            EARLY.replace(second=rng.randrange(50)),
        )
        + (txn_id, rng.choice(quantities), rng.choice(quantities), rng.random() < 0.1)
        for txn_id in range(400)
    ]
    ledgers = defaultdict(list)
    for inventory_id, _, _, *entry in sorted(transactions):
        ledgers[inventory_id].append(entry)

    def summarise(entries):
        qty_before, qty_after, mismatch_flags = zip(*entries)
        breaks = sum(
            None not in pair and pair[0] != pair[1]
            for pair in zip(qty_after, qty_before[1:])
        )
        return len(entries), sum(mismatch_flags), breaks, qty_after[-1]

    ddl = (
        "inventory_id int, txn_timestamp timestamp, txn_id int, "
        "qty_before int, qty_after int, qty_mismatch_flag boolean"
    )
    expected = [
        (inventory_id, *summarise(entries)) for inventory_id, entries in ledgers.items()
    ]
    assert (
        collect_sorted(summarise_ledgers(create_df(spark, ddl, transactions)))
        == expected
    )


@pytest.mark.parametrize("min_baskets, tile_items", [(1, 4), (3, 4), (3, 25), (3, 256)])
def test_frequent_pairs_are_exact_with_oversized_baskets(
    spark, min_baskets, tile_items
):
    rng = random.Random(2)
    sizes = [200, 25, 20, 12, 9, *rng.choices(range(1, 6), k=80)]
    baskets = [rng.choices([0] * 15 + list(range(40)), k=size) for size in sizes]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_df(
        spark, "cart int, good int", [*lines, (None, 1), (None, 2), (0, None)]
    )

    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    pairs = find_frequent_pairs(df, "cart", "good", min_baskets, tile_items)
    assert collect_sorted(pairs) == sorted(expected)


def test_frequent_pairs_avoid_self_join_of_oversized_basket(spark):
    item_count = 200_000
    oversized_basket = spark.range(item_count).selectExpr("-1L AS cart", "id AS good")
    small_baskets = spark.range(2 * item_count).selectExpr(
        "id DIV 2 AS cart", f"id % {item_count} AS good"
    )
    pairs = find_frequent_pairs(
        oversized_basket.union(small_baskets), "cart", "good", min_baskets=3
    )
    pair_summary = pairs.groupBy(F.expr("item_b - item_a"), "together").count()
    assert collect_sorted(pair_summary) == [(1, 3, item_count / 2)]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 180)
    chain = nodes[:120]
    star = nodes[120:175]
    ring = nodes[175:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (ring[1], ring[0]),
    ]
    expected = [
        (node, min(group), len(group))
        for group in (chain, star, ring)
        for node in group
    ]
    assert collect_sorted(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_sessionization_is_independent_of_event_batching(spark):
    gap, rng = timedelta(minutes=15), random.Random(4)
    intervals = [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), gap * 9]
    times = list(
        accumulate(rng.choices(intervals, k=200), initial=datetime(1969, 12, 30))
    )
    expected = []
    for time in times:
        if expected and time - expected[-1][1] <= gap:
            expected[-1] = (expected[-1][0], time, expected[-1][2] + 1)
        else:
            expected.append((time, time, 1))

    def build_partials(batch):
        events = create_df(
            spark, "key int, at timestamp", [(1, time) for time in batch]
        )
        return build_partial_sessions(
            events, "key", "at", gap, [F.count("*").alias("events")]
        )

    def merge(df):
        return merge_sessions(df, "key", gap, [F.sum("events").alias("events")])

    rng.shuffle(times)
    sessions = merge(
        merge(build_partials(times[:120])).union(build_partials(times[120:]))
    )
    assert collect_sorted(sessions.drop("key")) == expected


def test_daily_history_and_as_of_lookup(spark):
    def to_jan_date(day):
        return date(2025, 1, day) if day else None

    updates = [
        (5, 8, 9.0),
        (5, 17, 1.0),
        (7, 0, 1.0),
        (10, 0, None),
        (11, 0, None),
        (20, 0, 1.0),
    ]
    versions = [
        ("a", cost, datetime(2025, 1, day, hour)) for day, hour, cost in updates
    ]
    df = create_df(
        spark, "sku string, cost double, at timestamp", [*versions, ("a", 7.0, None)]
    )
    history = build_daily_history(df, "sku", "at", ["cost"])
    intervals = [(5, 10, 1.0), (10, 20, None), (20, None, 1.0)]
    assert collect_sorted(history) == [
        ("a", to_jan_date(start), to_jan_date(end), cost)
        for start, end, cost in intervals
    ]

    cost_by_day = {None: None, 1: 1.0, 9: 1.0, 10: None, 19: None, 20: 1.0, 31: 1.0}
    expected = [("a", to_jan_date(day), cost) for day, cost in cost_by_day.items()]
    expected.append(("b", to_jan_date(9), None))
    sales = create_df(spark, "sku string, day date", [row[:2] for row in expected])
    assert collect_sorted(lookup_as_of(sales, history, "sku", "day")) == expected
