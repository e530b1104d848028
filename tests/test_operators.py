"""Test the skew-resistant operators against plain Python on their small- and large-input paths."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from examlake.operators import hamming, sieve, skew
from examlake.operators.aggregates import max_row_by
from examlake.operators.cleaning import drop_incomplete, empty_to_null
from examlake.operators.components import connected_components
from examlake.operators.frequent import find_frequent_keys
from examlake.operators.skew import (
    lookup_join,
    repeat_rows,
    tiled_join,
    tile_counts,
    anti_join,
)
from examlake.sources.summaries import summary_frame
from tests.support import assert_rows, get_executed_plan, get_max_partition_share


def make_skewed_keys(count):
    """Generate skewed keys: about 50% are a single hot key and about 10% are null."""
    rng = random.Random(count)
    return [rng.choice(["hot"] * 5 + [None, *"abc", f"rare {i}"]) for i in range(count)]


@pytest.fixture
def without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_to_null_converts_whitespace_only_when_enabled(spark):
    df = summary_frame(
        spark, [("", 1), (" ", 2), (" a", 3), (None, 4)], "`a.b` string, n int"
    )
    assert_rows(empty_to_null(df), [(None, 1), (" ", 2), (" a", 3), (None, 4)])
    assert_rows(
        empty_to_null(df, blanks=True), [(None, 1), (None, 2), (" a", 3), (None, 4)]
    )


def test_drop_incomplete_removes_rows_with_null_or_numeric_nan(spark):
    rows = [
        ("a", 0.0, None),
        ("NaN", 1.0, "x"),
        (None, 1.0, "x"),
        ("b", float("nan"), "x"),
    ]
    df = summary_frame(spark, rows, "text string, number double, other string")
    assert_rows(drop_incomplete(df, ["text", "number"]), rows[:2])


def test_max_row_by_does_not_mix_values_across_rows(spark):
    rows = [
        ("a", 1, 9, "x"),
        ("a", 2, None, None),
        ("b", None, 5, "y"),
        ("b", 0, 1, "z"),
    ]
    df = summary_frame(spark, rows, "key string, first int, second int, rest string")
    assert_rows(max_row_by(df, "key", ["first", "second"]), [rows[1], rows[3]])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe(spark, at_either_size, how):
    keys = make_skewed_keys(200)
    values = {"hot": 1, None: 2, "a": 3, "unused": 4}
    df = summary_frame(spark, enumerate(keys), "row int, key string")
    lookup_df = summary_frame(spark, values.items(), "key string, value int")
    joined = [(i, key, values.get(key)) for i, key in enumerate(keys)]
    expected = {
        "left": joined,
        "inner": [row for row in joined if row[2]],
        "left_semi": [row[:2] for row in joined if row[2]],
        "left_anti": [row[:2] for row in joined if not row[2]],
    }
    assert_rows(lookup_join(df, lookup_df, ["key"], how), expected[how])


def test_lookup_join_distributes_hot_key_without_broadcast(
    spark, as_if_large, without_coalescing
):
    df = summary_frame(spark, enumerate(make_skewed_keys(4000)), "row int, key string")
    joined_df = lookup_join(
        df, summary_frame(spark, [("hot", 1)], "key string, value int"), ["key"]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert get_max_partition_share(joined_df) < 0.4


def test_saturated_bloom_filter_only_adds_false_positives(spark, monkeypatch):
    df = spark.range(500)
    lookup_df = spark.range(0, 500, 5).withColumn("mark", F.lit(1))
    assert sieve.bloom_semi_join(df, lookup_df, "id").count() == 100
    monkeypatch.setattr(sieve, "SLOTS", 2)
    assert sieve.bloom_semi_join(df, lookup_df, "id").count() > 300
    assert_rows(
        sieve.attach(df, lookup_df, "id"),
        [(i, None if i % 5 else 1) for i in range(500)],
    )


def test_anti_join_is_exact_with_saturated_bloom_filter(
    spark, at_either_size, monkeypatch
):
    monkeypatch.setattr(sieve, "SLOTS", 1)
    rows = list(enumerate(make_skewed_keys(400)))
    excluded_keys = {key for _, key in rows[:200]} - {"a"}
    keys_df = summary_frame(spark, [(key,) for key in excluded_keys], "key string")
    unmatched_df = anti_join(summary_frame(spark, rows, "row int, key string"), keys_df)
    assert_rows(unmatched_df, [row for row in rows if row[1] not in excluded_keys])


@pytest.mark.parametrize("left, right", [(100, 30), (1, 400), (400, 1)])
def test_tiled_join_distributes_matches_without_duplicates(
    spark, as_if_large, left, right
):
    def make_join_side(column, size):
        df = summary_frame(
            spark, [("one", i) for i in range(size)], f"key string, {column} int"
        )
        return df.withColumn("tiles", tile_counts(F.lit(left), F.lit(right)))

    pairs_df = tiled_join(
        make_join_side("a", left), make_join_side("b", right), ["key"]
    ).select("a", "b")
    assert_rows(pairs_df, [(a, b) for a in range(left) for b in range(right)])
    assert get_max_partition_share(pairs_df) < 0.4


def test_rows_are_repeated_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(skew, "_COPIES_PER_CHUNK", 4)
    copies = {"none": 0, "one": 1, "a chunk": 4, "more": 9}
    repeated_df = repeat_rows(
        summary_frame(spark, copies.items(), "name string, n bigint"), "n"
    )
    assert_rows(repeated_df, [(name,) for name in Counter(copies).elements()])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 150)),
        (7, 7),
        (999, 999),
    ]
    edges += [(500, 501), (501, 500), (500, 501)]
    components = [range(40), range(100, 151), range(500, 502)]
    assert_rows(
        connected_components(summary_frame(spark, edges, "one int, other int")),
        [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
    )


def make_near_duplicate_texts():
    """Return (key, text) rows and the brute-force same-key pairs within Hamming distance 3."""
    rng = random.Random(6)
    rows = {
        (key, "".join(rng.choices("AAAB😀", k=11))) for key in make_skewed_keys(400)
    }
    return rows, [
        (a[0], *sorted([a[1], b[1]]), distance)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (distance := sum(x != y for x, y in zip(a[1], b[1]))) <= 3
    ]


def find_near_pairs(spark, rows, spanning):
    rows = sorted(rows, key=lambda row: row[1])
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = summary_frame(spark, indexed_rows, "id bigint, key string, text string")
    pairs = hamming.near_pairs(df, ["key"], "text", 11, 3, spanning).collect()
    return [(*rows[a], rows[b][1], distance) for a, b, distance in pairs]


def find_connected_components(pairs):
    components = {}
    for key, *texts, _ in pairs:
        merged = frozenset().union(
            *(components.get((key, text), {(key, text)}) for text in texts)
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize(
    "small, crowded",
    [(1000, 1000), (1, 1000), (3, 8)],
    ids=["joined", "one tile", "split, tiled"],
)
def test_near_pairs_match_brute_force_for_each_bucket_strategy(
    spark, monkeypatch, small, crowded
):
    monkeypatch.setattr(hamming, "SMALL_BUCKET", small)
    monkeypatch.setattr(hamming, "CROWDED_BUCKET", crowded)
    rows, expected = make_near_duplicate_texts()
    assert len(expected) > 100
    assert Counter(find_near_pairs(spark, rows, spanning=False)) == Counter(expected)


def test_near_pairs_match_brute_force_when_oversized_buckets_are_split(
    spark, monkeypatch
):
    for threshold_name in ("SMALL_BUCKET", "CROWDED_BUCKET", "LARGEST_TILED_BUCKET"):
        monkeypatch.setattr(hamming, threshold_name, 2)
    rows, expected = make_near_duplicate_texts()
    assert Counter(find_near_pairs(spark, rows, spanning=False)) == Counter(expected)


@pytest.mark.parametrize("crowded", [1000, 8], ids=["one tile", "split, tiled"])
def test_spanning_pairs_preserve_components_with_fewer_edges(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(hamming, "SMALL_BUCKET", 1)
    monkeypatch.setattr(hamming, "CROWDED_BUCKET", crowded)
    rows, all_pairs = make_near_duplicate_texts()
    spanning_pairs = set(find_near_pairs(spark, rows, spanning=True))
    assert spanning_pairs < set(all_pairs)
    assert find_connected_components(spanning_pairs) == find_connected_components(
        all_pairs
    )


def test_finds_frequent_keys_among_many_rare_keys(spark):
    keys = make_skewed_keys(50_000)
    df = summary_frame(spark, [(key,) for key in keys], "key string")
    expected = [(key, count) for key, count in Counter(keys).items() if count > 50]
    assert_rows(find_frequent_keys(df, ["key"], 0.001), expected)
