"""Test the generic operators against brute-force reference implementations on skewed data."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyline.operators import baskets
from tallyline.operators.as_of import as_of_join
from tallyline.operators.components import connected_components
from tallyline.operators.joins import fits_broadcast, lookup_join
from tallyline.operators.near_matches import find_nearest_codes
from tallyline.operators.prefilter import WORDS_OPTION, split_candidates
from tallyline.operators.running import running_totals, totals_with_median
from tallyline.operators.sampling import sample_per_group
from tallyline.workspace import materialize
from tests.comparison import assert_tables_equal, sorted_rows
from tests.support import (
    LARGE_TABLE_CONF,
    create_df,
    get_physical_plan,
    session_options,
)


@pytest.fixture
def large_tables(spark):
    with session_options(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, of which a third share one hot key and a sixth have a null key."""
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 1000) END"
    )
    return spark.range(0, 60_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def labels(spark):
    return create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("5", "c"), (None, "d"), ("x", "e")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(large_tables, skewed, labels, how):
    salted_df = lookup_join(skewed, labels, ["key"], how)
    plain_df = skewed.join(labels, "key", how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_tables_equal(
        salted_df.groupBy(salted_df.columns).count(),
        plain_df.groupBy(plain_df.columns).count(),
    )


def test_salted_join_distributes_hot_key(spark, skewed, labels):
    def get_max_partition_share(df):
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    with session_options(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_share(skewed.join(labels, "key", "left")) > 0.5
        assert get_max_partition_share(lookup_join(skewed, labels, ["key"])) < 0.125


def test_salted_join_distributes_hot_key_from_single_input_partition(
    spark, skewed, labels
):
    single_partition_df = materialize(skewed.coalesce(1))
    with session_options(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        partition_counts_df = (
            lookup_join(single_partition_df, labels, ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts_df.collect()]
        assert max(sizes) < 0.125 * sum(sizes)
        # Row order after a shuffle can change on retry, so shuffled input must not be salted by row position.
        assert "monotonically" not in get_physical_plan(
            lookup_join(single_partition_df.repartition(4), labels, ["key"])
        )


def test_long_repetitive_titles_are_not_broadcast_at_default_threshold(spark):
    titles_df = spark.range(100_000).selectExpr(
        "string(id) AS sku", "repeat('x', 5000) AS product_title"
    )
    assert not fits_broadcast(materialize(titles_df))


@pytest.mark.parametrize(("words", "most"), [(2**20, 1010), (128, 2200), (1, 20_000)])
def test_prefilter_has_no_false_negatives_at_any_saturation(spark, words, most):
    df = spark.range(20_000)
    lookup_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    with session_options(spark, {WORDS_OPTION: str(words)}):
        candidates, non_candidates = (
            {row.id for row in split_df.collect()}
            for split_df in split_candidates(df, lookup_df, ["id"])
        )
    assert candidates >= set(range(0, 20_000, 20))
    assert len(candidates) <= most
    assert non_candidates == set(range(20_000)) - candidates


def test_broadcast_decision_uses_uncompressed_size(spark, skewed):
    def get_join_plan(length):
        labels_df = spark.range(0, 5000, numPartitions=1).selectExpr(
            "string(id) key", f"repeat('x', {length}) label"
        )
        return get_physical_plan(lookup_join(skewed, materialize(labels_df), ["key"]))

    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(2000)


def test_lookup_join_applies_match_predicate_with_and_without_broadcast(spark, labels):
    df = create_df(
        spark, "key string, wanted boolean", [("5", True), ("5", False), ("5", None)]
    )
    for options in ({}, LARGE_TABLE_CONF):
        with session_options(spark, options):
            joined_df = lookup_join(df, labels, ["key"], only=col("wanted"))
            assert sorted_rows(joined_df.drop("key")) == [
                (False, None),
                (None, None),
                (True, "c"),
            ]


def test_running_totals_carry_across_range_partitions(spark, large_tables, chance):
    names = (
        ["hot"] * 60
        + ["cold", None] * 15
        + [f"{letter}{number}" for letter in "az" for number in range(30)]
    )
    rows = [(chance.choice(names), step, chance.randint(-5, 9)) for step in range(900)]
    df = create_df(spark, "name string, step int, value int", rows)
    group_sums, running_sums = Counter(), {}
    for name, step, value in rows:
        group_sums[name] += value
        running_sums[step] = group_sums[name]
    actual = running_totals(df, ["name"], ["step"], {"value": "value"}).collect()
    assert sorted(
        (row.step, row.running_value, row.overall_value) for row in actual
    ) == [(step, running_sums[step], group_sums[name]) for name, step, _ in rows]


def test_medians_are_exact(spark, large_tables, chance):
    groups = {
        "hot": [chance.random() for _ in range(1000)],
        "ties": [1.0] * 50 + [2.0] * 50,
        None: [3.0, None, 1.0, 8.0],
        "one": [4.0],
    }
    rows = [
        (name, value)
        for name, values in {**groups, "none": [None]}.items()
        for value in values
    ]
    result_df = totals_with_median(
        create_df(spark, "name string, value double", rows), ["name"], "value"
    )
    expected = {
        name: statistics.median(filter(None, values)) for name, values in groups.items()
    }
    assert dict(result_df.collect()) == {**expected, "none": None}


def test_as_of_join_matches_latest_event_at_or_before_timestamp(
    spark, large_tables, chance
):
    def generate_key_and_time():
        time = datetime(2024, 1, 1) + timedelta(
            days=chance.choice([0, 1, 2, 9]), hours=chance.randint(0, 23)
        )
        return chance.choice(["hot"] * 5 + ["a", "b", "c", None]), chance.choice(
            [time] * 20 + [None]
        )

    left_rows = [generate_key_and_time() for _ in range(300)]
    events = [
        (*generate_key_and_time(), chance.choice([1, 2, None])) for _ in range(120)
    ]

    def get_latest_event(key, time):
        candidates = [
            event[1:]
            for event in events
            if key and time and event[0] == key and event[1] and event[1] <= time
        ]
        return max(
            candidates, key=lambda event: (event[0], event[1] or 0), default=None
        )

    schema = "key string, time timestamp_ntz"
    joined_df = as_of_join(
        create_df(spark, schema, left_rows),
        create_df(spark, f"{schema}, size int", events),
        ["key"],
        "time",
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (*row, get_latest_event(*row)) for row in left_rows
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, chance):
    chain = [f"c{number}" for number in chance.sample(range(400), 400)]
    leaves = [f"s{number}" for number in range(300)]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("loop", "loop"),
    ]
    members = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "one string, other string", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(chain),
        sorted(["hub", *leaves]),
        ["x", "y"],
    ]


def make_baskets(spark, orders):
    sales = [
        ("wish", str(code), str(sku))
        for code, skus in enumerate(orders)
        for sku in skus
    ]
    invalid_rows = [
        ("wish", None, "1"),
        ("wish", "", "1"),
        ("wish", "0", None),
        ("wish", "0", ""),
    ]
    return baskets.build_baskets(
        create_df(
            spark,
            "platform string, order_code string, sku string",
            sales + sales[:9] + invalid_rows,
        )
    )


def count_frequent_subsets(orders, size, min_count):
    counts = Counter(
        subset
        for skus in orders
        for subset in itertools.combinations(sorted(map(str, skus)), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_count}


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_are_exact_when_large_baskets_overlap(spark, chance, min_orders):
    orders = [
        chance.sample(range(120), size)
        for size in [120, 70, 70, 50, 40, 33, 32] + [1, 2, 3, 4] * 30
    ]
    pairs = baskets.find_frequent_pairs(
        make_baskets(spark, orders), min_orders
    ).collect()
    assert {
        (row.sku_a, row.sku_b): row.pair_orders for row in pairs
    } == count_frequent_subsets(orders, 2, min_orders)


def test_two_large_baskets_do_not_explode_into_all_pairs(spark, monkeypatch):
    orders = [range(5000), range(5000), *((sku, sku + 1) for sku in range(0, 5000, 2))]
    candidate_dfs = []

    def count_candidates_spy(items_df, original=baskets._count_candidates):
        candidate_dfs.append(original(items_df))
        return candidate_dfs[-1]

    monkeypatch.setattr(baskets, "_count_candidates", count_candidates_spy)
    assert baskets.find_frequent_pairs(make_baskets(spark, orders), 3).count() == 2500
    assert candidate_dfs[0].count() == 2500


def test_finds_frequent_itemsets_of_every_size(spark, chance):
    orders = [
        range(18),
        *[range(5)] * 4,
        *(chance.sample(range(14), chance.randint(1, 4)) for _ in range(150)),
    ]
    actual = baskets.find_frequent_itemsets(
        make_baskets(spark, orders), 5, 0.001
    ).collect()
    expected = {
        subset: count
        for size in range(2, 8)
        for subset, count in count_frequent_subsets(orders, size, 5).items()
    }
    assert max(map(len, expected)) == 5
    assert {tuple(row.skus): row.order_count for row in actual} == expected


def test_all_itemsets_of_recurring_order_are_mined_in_parallel(spark):
    itemsets_df = baskets.find_frequent_itemsets(
        make_baskets(spark, [range(16)] * 5), 5, 0.001
    )
    partition_sizes = [
        size for _, size in itemsets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2**16 - 1 - 16
    assert len(partition_sizes) == 8


def edits(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = edits(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, 1 + edits(left[1:], right), 1 + edits(left, right[1:])
    )


def test_codes_within_one_edit_are_matched_exactly_once(spark, chance):
    codes = sorted(
        {
            "".join(chance.choices("AAab灯é ", k=chance.randint(0, 4)))
            for _ in range(260)
        }
    )
    known_codes, input_codes = codes[::2], codes[1::2]

    def normalize(code):
        return code.strip(" ").replace("a", "A").replace("b", "B")

    expected = []
    for code in input_codes:
        distances = {
            candidate: edits(normalize(code), normalize(candidate))
            for candidate in known_codes
        }
        closest = [
            candidate
            for candidate in known_codes
            if distances[candidate] == min(1, *distances.values())
        ]
        if closest:
            expected.append((code, distances[closest[0]], len(closest), min(closest)))
    codes_df, catalog_df = (
        create_df(spark, "code string", [(code,) for code in values])
        for values in (input_codes, known_codes)
    )
    assert (
        sorted(sorted_rows(find_nearest_codes(codes_df, catalog_df, "code")))
        == expected
    )


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    df = spark.range(100_000).selectExpr(
        "id div 100 AS team", "greatest(id % 100, 59) AS value"
    )
    sample_df = sample_per_group(df, ["team"], 5, seed=1)
    value_counts = Counter(row.value for row in sample_df.collect())
    assert value_counts.total() == 5000
    assert value_counts[59] / 5000 == pytest.approx(0.6, abs=0.025)
    assert len(value_counts) == 41


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(500).selectExpr(
        "if(id < 3, 'few', 'many') AS team", "nullif(id div 4, 0) AS value"
    )
    sample = sorted_rows(sample_per_group(df, ["team"], 20, seed=1))
    assert sample[:3] == [("few", number, 1.0, None) for number in (1, 2, 3)]
    assert sample == sorted_rows(
        sample_per_group(df.repartition(7), ["team"], 20, seed=1)
    )
    assert sample != sorted_rows(sample_per_group(df, ["team"], 20, seed=2))
