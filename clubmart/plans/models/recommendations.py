"""Item recommendations based on member preference clusters.

Members are clustered by purchase history using a multinomial mixture model, then recommended the
most popular items in their cluster. This avoids scoring each member against the whole catalogue or
enumerating item pairs, so the cost scales only with the size of the history.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from clubmart.functions.amounts import or_zero
from clubmart.functions.times import utc
from clubmart.operators.joins import lookup_join
from clubmart.operators.ordered import OrderedRows, assign_surrogate_keys
from clubmart.operators.skew import KeySampler
from clubmart.plans.sales.items import with_purchase_columns
from clubmart.scratch import materialize, scratch_table
from clubmart.session import run_concurrently

SUGGESTIONS = 10

# Initial number of clusters, assigned arbitrarily. Clusters that become empty are dropped.
TASTE_GROUPS = 32
LEARNING_STEPS = 4

# Maximum dimension of the hashed item feature vector, which bounds the size of the model.
MAX_FEATURES = 1 << 17

# Members with more items than this, such as resellers, are down-weighted to count as this many.
FULL_WEIGHT_ITEMS = 30

_RANKS_PER_BLOCK = 10_000


class HitRates(NamedTuple):
    """Counts of members with a new holdout purchase, and of those recommended such an item."""

    members: int
    hits: int
    baseline_hits: int


def split_history(
    members: DataFrame,
    catalog: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    cutoff: datetime | str,
) -> tuple[DataFrame, DataFrame]:
    """Split known (member_id, item_id) pairs into history and holdout by first purchase time."""
    member_purchases = lookup_join(
        purchases, members.select("member_id"), "member_id", "left_semi"
    )
    sampler = KeySampler(lines, "transaction_id", "item_id")
    catalog_lines = lookup_join(
        lines, catalog.select("item_id"), "item_id", "left_semi", sampler
    )
    interactions = scratch_table(
        with_purchase_columns(
            catalog_lines,
            member_purchases,
            "member_id",
            "transaction_ts",
            probe=sampler,
        )
        .groupBy("member_id", "item_id")
        .agg((F.min("transaction_ts") < utc(cutoff)).alias("in_history"))
    )
    history = interactions.filter("in_history")
    holdout = interactions.filter("NOT in_history")
    return history.drop("in_history"), holdout.drop("in_history")


def compute_item_popularity(history: DataFrame) -> DataFrame:
    """Count ``buyers`` per item and derive its ``overall_rank``, breaking ties by lower item_id."""
    buyer_counts = _count_buyers(history, "item_id")
    order_by = [desc("buyers"), "item_id"]
    return scratch_table(assign_surrogate_keys(buyer_counts, "overall_rank", order_by))


def recommend_items(
    history: DataFrame, popularity: DataFrame, k: int = SUGGESTIONS
) -> DataFrame:
    """Recommend each member's top ``k`` unpurchased items by popularity within their cluster.

    The score is the item's buyer count in the cluster plus a fraction based on its overall buyer
    count. The fraction breaks ties and ranks items with no buyers in the cluster.
    """
    clusters = cluster_members_by_preference(history, popularity)
    purchased = lookup_join(history, clusters, "member_id")
    cluster_counts = _count_buyers(
        purchased, "taste_group", "item_id"
    ).withColumnRenamed("buyers", "in_group")
    cluster_ids = clusters.agg(collect_set("taste_group")).scalar()
    score = or_zero("in_group") + col("buyers") / (col("buyers") + 1)
    scores = (
        popularity.withColumn("groups", cluster_ids)
        .select(explode("groups").alias("taste_group"), "item_id", "buyers")
        .join(cluster_counts, ["taste_group", "item_id"], "left")
        .select("taste_group", "item_id", score.alias("score"))
    )
    return _select_top_unpurchased_items(clusters, purchased, scores, k)


def cluster_members_by_preference(
    history: DataFrame, popularity: DataFrame, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Return each member's cluster (``taste_group``) and purchased item count (``owned``).

    Each iteration fits a naive Bayes model to the current assignments and reassigns every member to
    their most likely cluster (hard EM). Initialising from a member_id hash keeps runs reproducible.
    """
    item_count = popularity.count()
    num_features = min(max_features, 2 << item_count.bit_length())
    # Hashing into a small multiple of num_features bounds each term set with few extra collisions.
    term = pmod(xxhash64("item_id"), lit(16 * num_features))
    member_terms = history.groupBy("member_id").agg(
        count("*").alias("owned"), collect_set(term).alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    weight = least(lit(1.0), FULL_WEIGHT_ITEMS / col("owned"))
    vectors = materialize(
        hashing_tf.transform(member_terms).drop("terms").withColumn("weight", weight)
    )

    initial_cluster = pmod(xxhash64("member_id"), lit(TASTE_GROUPS))
    assignments = vectors.withColumn("taste_group", initial_cluster)
    if item_count:
        estimator = NaiveBayes(
            labelCol="taste_group",
            weightCol="weight",
            smoothing=min(item_count / num_features, 0.5),
            probabilityCol="",
            rawPredictionCol="",
        )
        for _ in range(LEARNING_STEPS):
            predictions = estimator.fit(assignments).transform(vectors)
            assignments = predictions.withColumnRenamed("prediction", "taste_group")
    return scratch_table(
        assignments.select("member_id", col("taste_group").cast("int"), "owned")
    )


def recommend_and_score(
    history: DataFrame, holdout: DataFrame, k: int = SUGGESTIONS
) -> tuple[DataFrame, HitRates]:
    """Build recommendations from the history and evaluate them and the baseline on the holdout."""
    popularity = compute_item_popularity(history)

    def recommend_and_count_hits() -> tuple[DataFrame, int]:
        recommended = scratch_table(recommend_items(history, popularity, k))
        matched = recommended.join(holdout, ["member_id", "item_id"], "left_semi")
        return recommended, matched.select("member_id").distinct().count()

    (recommendations, hits), (member_count, baseline_hits) = run_concurrently(
        history.sparkSession,
        [
            recommend_and_count_hits,
            lambda: _evaluate_popularity_baseline(history, holdout, popularity, k),
        ],
    )
    return recommendations, HitRates(member_count, hits, baseline_hits)


def _evaluate_popularity_baseline(
    history: DataFrame, holdout: DataFrame, popularity: DataFrame, k: int
) -> Row:
    """Count the members eligible for evaluation and the hits for the popularity baseline.

    A hit means a member's most popular holdout item is in the top ``k``, excluding past purchases.
    """
    best_holdout_ranks = (
        lookup_join(holdout, popularity, "item_id", "left")
        .groupBy("member_id")
        .agg(F.min("overall_rank").alias("best"))
    )
    return (
        lookup_join(
            lookup_join(history, popularity, "item_id"),
            best_holdout_ranks,
            "member_id",
            probe=history,
        )
        .groupBy("member_id", "best")
        .agg(expr("count_if(overall_rank < best)").alias("owned_above"))
        .selectExpr("count(*)", f"count_if(best - owned_above <= {k})")
        .first()
    )


def _count_buyers(interactions: DataFrame, *by: str) -> DataFrame:
    return interactions.groupBy(*by).agg(count("*").alias("buyers"))


def _select_top_unpurchased_items(
    clusters: DataFrame, purchased: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` items in each member's cluster that the member has not purchased."""
    with_sort_key = materialize(scores.withColumn("place", -col("score")))
    by_score = OrderedRows.of(
        with_sort_key, order=["place", "item_id"], by=["taste_group"]
    )
    ranking = scratch_table(
        by_score.with_running_sums({"rank": lit(1)}).result().drop("place")
    )
    unpurchased_ranks = _find_top_unpurchased_ranks(
        clusters, lookup_join(purchased, ranking, ["taste_group", "item_id"]), k
    )
    selected_ranks = unpurchased_ranks.select(
        "member_id", "taste_group", posexplode("free").alias("index", "rank")
    )

    # The top ranks of a large cluster are the hot keys that skew the final join.
    estimated_keys = clusters.selectExpr(
        "taste_group", f"explode(sequence(1L, {k})) AS rank"
    )
    return lookup_join(
        selected_ranks, ranking, ["taste_group", "rank"], probe=estimated_keys
    ).selectExpr("member_id", "index + 1 AS item_rank", "item_id", "score")


def _find_top_unpurchased_ranks(
    clusters: DataFrame, purchased: DataFrame, k: int
) -> DataFrame:
    """Return each member's top ``k`` ranks absent from ``purchased`` in the array column ``free``.

    Only the first ``owned + k`` ranks can qualify, and they are searched in blocks of bounded size.
    """
    member_cols = ["member_id", "taste_group", "owned"]
    max_rank = f"owned + {k}"
    block_size = _RANKS_PER_BLOCK
    blocks = clusters.selectExpr(
        *member_cols, f"explode(sequence(0, ({max_rank}) div {block_size})) AS block"
    )
    purchased_ranks = purchased.filter(f"rank <= {max_rank}").selectExpr(
        *member_cols, f"rank div {block_size} AS block", "rank"
    )
    ranks = f"sequence(greatest(1, block * {block_size}), least({max_rank}, (block + 1) * {block_size} - 1))"
    return (
        blocks.unionByName(purchased_ranks, allowMissingColumns=True)
        .groupBy(*member_cols, "block")
        .agg(
            F.slice(array_except(expr(ranks), collect_list("rank")), 1, k).alias("free")
        )
        .groupBy(*member_cols)
        .agg(F.slice(sort_array(flatten(collect_list("free"))), 1, k).alias("free"))
    )
