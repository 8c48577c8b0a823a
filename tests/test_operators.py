"""Test generic operators against brute-force results and check partition balance under skew."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    spark_partition_id,
)

from clubmart.operators.components import connected_components
from clubmart.operators.copies import deduplicate_by_key
from clubmart.operators.itemsets import find_frequent_itemsets
from clubmart.operators.joins import LOOKUP_JOIN_TYPES, as_of_join, lookup_join
from clubmart.operators.ordered import OrderedRows, assign_surrogate_keys, get_max_key
from clubmart.operators.pairs import count_item_pairs
from clubmart.operators.per_object import ObjectCode, process_objects
from clubmart.operators.periods import HOUR, fill_gaps
from clubmart.operators.ranking import top_per_group, top_with_ties
from clubmart.operators.sizes import fits_broadcast, materialize_for_size_stats
from clubmart.operators.skew import build_hot_key_predicate
from tests.support import (
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NUM_ROWS = 24_000


def make_skewed_df(spark, hot_key="7"):
    """Build a DataFrame in which a third of the rows share one hot key."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 50 != 1 THEN id % 1000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", key_expr, "nullif(id % 7, 0) AS value"
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = collect_multiset(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("large_scale_plans")
class TestWithHotKeys:
    def test_only_keys_exceeding_per_task_share_are_hot(self, spark):
        df = make_skewed_df(spark)
        assert_rows(
            df.filter(build_hot_key_predicate(df, ["key"])).select("key").distinct(),
            [(7,)],
        )
        assert build_hot_key_predicate(df, ["id"]) is None

    @pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
    def test_salted_lookup_join_matches_plain_join(self, spark, how):
        lookup_df = make_df(
            spark, "key long, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
        )
        df = make_skewed_df(spark)
        result = lookup_join(df, lookup_df, "key", how)
        assert "Broadcast" not in get_physical_plan(result)
        assert collect_multiset(result) == collect_multiset(
            df.join(lookup_df, "key", how)
        )

    @pytest.mark.parametrize("hot", ["7", "NULL"])
    def test_lookup_join_distributes_hot_key_across_partitions(self, spark, hot):
        df = make_skewed_df(spark, hot)
        lookup_df = spark.range(1000).selectExpr("id AS key", "1 AS label")
        with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
            assert (
                max_partition_fraction(lookup_join(df, lookup_df, "key", "left"))
                < 1 / 8
            )

    @pytest.mark.parametrize("by", [["key"], []])
    def test_sliced_windows_match_plain_windows(self, spark, by):
        df = make_skewed_df(spark).withColumn(
            "rare", expr("IF(id % 9000 = 3, id, NULL)")
        )
        ordered = OrderedRows.of(df, ["id"], by)
        assert max_partition_fraction(ordered.sliced) < 1 / 4
        result = ordered.with_last_before({"seen": col("rare")})
        result = result.with_running_sums({"total": col("value")}).result()

        window = Window.partitionBy(*by).orderBy("id")
        last_seen = last("rare", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        total = coalesce(F.sum("value").over(window), lit(0))
        assert collect_multiset(result) == collect_multiset(
            df.withColumns({"seen": last_seen, "total": total})
        )

    def test_as_of_join_matches_latest_change_at_or_before_each_row(self, spark):
        rng = random.Random(1)
        timestamps = [*range(30), *[9] * 30]
        rows = [(rng.choice("aaabc"), rng.choice(timestamps)) for _ in range(600)]
        changes = [(key, ts, f"{key}{ts}") for key in "abd" for ts in (4, 9, 10, 25)]
        result = as_of_join(
            make_df(spark, "key string, at int", rows),
            make_df(spark, "key string, at int, price string", changes),
            by=["key"],
            order=["at"],
        )

        def get_price_as_of(key, ts):
            return max(
                (c[1:] for c in changes if c[0] == key and c[1] <= ts),
                default=(0, None),
            )[1]

        assert_rows(result, [(*row, get_price_as_of(*row)) for row in rows])

    def test_surrogate_keys_are_consecutive_in_sort_order(self, spark):
        keyed_df = assign_surrogate_keys(
            make_skewed_df(spark), "number", [desc("id")], after=2**40
        )
        assert_rows(
            keyed_df.select("id", "number"),
            [(n, 2**40 + NUM_ROWS - n) for n in range(NUM_ROWS)],
        )

    def test_surrogate_keys_are_stable_after_shuffle_output_loss(self, spark):
        keyed_df = assign_surrogate_keys(make_skewed_df(spark), "number", ["value"])
        before = collect_multiset(keyed_df)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert "Exchange" not in get_physical_plan(keyed_df)
        assert collect_multiset(keyed_df.select("*")) == before

    def test_surrogate_keys_handle_duplicate_rows_and_empty_input(self, spark):
        duplicates_df = spark.range(5).selectExpr("'same' AS name")
        assert_rows(
            assign_surrogate_keys(duplicates_df, "n", ["name"]).select("n"),
            zip(range(1, 6)),
        )
        assert assign_surrogate_keys(duplicates_df.limit(0), "n", ["name"]).count() == 0

    @pytest.mark.parametrize(
        ("adaptive", "per_task"), [("true", 1000), ("true", 50), ("false", 50)]
    )
    def test_connected_components_handle_long_chains_and_stars(
        self, spark, adaptive, per_task
    ):
        nodes = random.Random(2).sample(range(-500, 5000), 700)
        chain = nodes[:200]
        star = nodes[200:600]
        pairs = nodes[600:]
        components = [chain, star, *zip(pairs[::2], pairs[1::2])]
        edges = [
            *itertools.pairwise(chain),
            *((star[0], leaf) for leaf in star),
            *components[2:],
        ]
        with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
            result = connected_components(
                make_df(spark, "a long, b long", edges), per_task
            )
        assert_rows(
            result,
            [(node, min(component)) for component in components for node in component],
        )


def test_only_tables_under_the_threshold_are_broadcast(spark):
    df = make_skewed_df(spark)
    lookup_df = spark.range(5_000_000).selectExpr("id AS key").filter("key < 3")
    assert not fits_broadcast(lookup_df)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, lookup_df, "key", "left")
    )
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, materialize_for_size_stats(lookup_df), "key", "left")
    )
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, lookup_df, "key", "full")


def test_get_max_key_handles_negative_keys_and_empty_input(spark):
    negative_df = make_df(spark, "id long", [(-5,), (-3,)])
    empty_df = make_df(spark, "id long", [])
    assert (get_max_key("id", negative_df, empty_df), get_max_key("id", empty_df)) == (
        -3,
        0,
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(3, 256), (3, 4), (1, 4), (2, 7)]
)
def test_pair_counts_are_exact_for_any_block_size(spark, min_baskets, block_items):
    rng = random.Random(3)
    sizes = [*rng.choices(range(1, 6), k=150), 9, 12, 20, 30, 38, 40]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    assert_rows(
        count_item_pairs(
            make_df(spark, "basket long, item long", lines), min_baskets, block_items
        ),
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets = make_df(
        spark, "basket long, item long", [(1, 5), (1, 9), (2, 5), (2, 9), (2, 11)]
    )
    assert_rows(count_item_pairs(large_basket.union(small_baskets), 3), [(5, 9, 3)])


def test_frequent_itemsets_are_exact_when_one_basket_contains_all_items(spark):
    rng, catalog = random.Random(4), range(-3, 1200)
    small_baskets = [
        sorted(rng.sample(catalog[:14], rng.randrange(1, 8))) for _ in range(80)
    ]
    small_baskets += [[item] for item in catalog] * 2
    counts = Counter(
        subset
        for basket in small_baskets
        for size in range(1, len(basket) + 1)
        for subset in itertools.combinations(basket, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate([*small_baskets, catalog])
        for item in basket
    ]
    lines = make_df(spark, "basket long, item long", rows)
    assert_rows(
        find_frequent_itemsets(
            lines, lines.groupBy("item").count().toDF("item", "baskets"), 3
        ),
        [
            (",".join(map(str, items)), len(items), n + 1)
            for items, n in counts.items()
            if n >= 2
        ],
    )


def test_deduplication_shuffles_only_duplicate_rows(spark):
    df = (
        spark.range(3000)
        .selectExpr("IF(id % 3 = 0, 0, id) AS id")
        .selectExpr("unhex(id)", "id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        deduplicated_df = deduplicate_by_key(df, "id")
        assert "LeftAnti" in get_physical_plan(deduplicated_df)
        assert collect_multiset(deduplicated_df) == collect_multiset(df.distinct())


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(make_skewed_df(spark), ["key"], [desc("id")], 2, "rank")
    assert "2, Partial" in get_physical_plan(top_df)
    assert_rows(
        top_df.filter("key = 7").select("id", "rank"),
        [(NUM_ROWS - 3, 1), (NUM_ROWS - 6, 2)],
    )


def test_top_with_ties_includes_tied_rows_at_every_rank(spark):
    df = make_df(spark, "name string, score int", zip("abcdef", [9, 9, 5, 5, 5, 1]))
    ranks = dict(collect_rows(top_with_ties(df, "score", 2, "rank"), "name", "rank"))
    assert ranks == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 2}


def test_gaps_are_filled_across_dst_transition(spark):
    series = make_df(
        spark, "at timestamp, n int", [("2026-11-01 02:00", 1), ("2026-11-01 07:00", 2)]
    )
    counts = defaultdict(lambda: None, {2: 1, 7: 2})
    expected = [(f"2026-11-01 0{hour}:00", counts[hour]) for hour in range(2, 8)]
    assert_rows(fill_gaps(series, "at", HOUR), expected)


def test_process_objects_retries_and_isolates_failures_per_row(spark):
    calls = Counter()

    def compute_size(content):
        calls[content] += 1
        if content == b"flaky" and calls[content] < 2:
            raise TimeoutError
        return {"size": {b"text": "big", b"huge": 2**70}.get(content) or len(content)}

    contents = [b"ok", b"flaky", None, b"text", b"huge", b""]
    objects = make_df(spark, "id int, content binary", enumerate(contents)).coalesce(1)
    results = process_objects(
        objects, ObjectCode(compute_size, "size int"), max_attempts=3
    )
    assert_rows(
        results.selectExpr("id", "size", "attempts", "error IS NOT NULL AS failed"),
        [
            (0, 2, 1, False),
            (1, 5, 2, False),
            (2, None, 3, True),
            (3, None, 1, True),
            (4, None, 1, True),
            (5, 0, 1, False),
        ],
    )
    with pytest.raises(ValueError, match="must differ"):
        process_objects(objects, ObjectCode(compute_size, "id int"))
