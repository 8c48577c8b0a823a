"""Test approximate aggregates against exact results, and models against held-out periods."""

import bisect
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from clubmart.functions.times import utc
from clubmart.plans.fulfilment.queries import approx_shipment_quantiles
from clubmart.plans.models import demand, lapse, queries, recommendations, segments
from clubmart.plans.sales import sketches
from clubmart.plans.sales.queries import approx_distinct_buyers, approx_frequent_items
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.sources.tables import read_tables
from tests.support import (
    assert_rows,
    collect_multiset,
    make_df,
    member,
    make_purchase,
    collect_rows,
    run_sql,
)

SALES = "purchase_lines JOIN purchases USING (transaction_id) JOIN catalog_items USING (item_id)"
MONTH = "date_trunc('month', transaction_ts)::date"


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_close_to_true_buyers(estimates, folder, condition="true"):
    sql = f"""SELECT manufacturer_name, {MONTH} AS m, count(*), count(DISTINCT member_id)
        FROM {SALES} WHERE {condition} GROUP BY manufacturer_name, ROLLUP (m)"""
    expected = {row[:3]: row[3] for row in query_exact_rows(folder, sql)}
    actual = {row[:3]: row[3] for row in collect_rows(estimates)}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_estimated_buyers_are_within_five_percent(spark, folder):
    assert_close_to_true_buyers(approx_distinct_buyers(spark, folder), folder)


def test_stored_sketches_merge_over_month_range(spark, data_dir, tmp_path):
    catalog, purchases, lines = read_tables(spark, data_dir, *WAREHOUSE_TABLES[1:])
    is_old = col("transaction_ts") < utc("2026-03-01")
    for month_filter in (is_old, ~is_old, ~is_old):
        sketches.store_buyer_sketches(
            lines, purchases.filter(month_filter), catalog, str(tmp_path)
        )
    stored = sketches.read_buyer_sketches(spark, str(tmp_path))
    estimates = sketches.estimate_distinct_buyers(
        stored, date(2026, 1, 1), date(2026, 3, 1)
    )
    assert_close_to_true_buyers(
        estimates, data_dir, f"{MONTH} BETWEEN '2026-01-01' AND '2026-03-01'"
    )


def test_frequent_items_match_half_percent_threshold_within_tolerance(spark, folder):
    sql = "SELECT item_id, sum(quantity)::bigint FROM purchase_lines WHERE quantity > 0 GROUP BY 1"
    units = dict(query_exact_rows(folder, sql))
    total = sum(units.values())
    actual = set(collect_rows(approx_frequent_items(spark, folder)))

    def items_above(share):
        return {
            (item, sold, total) for item, sold in units.items() if sold >= share * total
        }

    assert items_above(0.005) and items_above(0.005) <= actual <= items_above(0.004)


def is_near_quantile(estimate, values, quantile):
    if not values:
        return estimate is None
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    tolerance = 0.005 * len(values) + 1
    return (
        estimate in values
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"""SELECT {MONTH}, list(total_weight_kg::double),
            list((epoch_us(completed_at) - epoch_us(transaction_ts)) / 3.6e9)
                FILTER (status = 'completed' AND completed_at >= transaction_ts)
        FROM purchases GROUP BY 1"""
    by_month = {
        month: (sorted(kg), sorted(hours or []))
        for month, kg, hours in query_exact_rows(folder, sql)
    }
    actual = approx_shipment_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in actual} == {
        month: len(v[0]) for month, v in by_month.items()
    }
    for row in actual:
        for measure, values in zip(["weight", "hours"], by_month[row.sales_month]):
            assert is_near_quantile(row[f"{measure}_p50"], values, 0.5)
            assert is_near_quantile(row[f"{measure}_p95"], values, 0.95)


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, data_dir
):
    sql = f"""SELECT member_id, item_id, min(transaction_ts) < '{queries.QUARTER_START}'
        FROM {SALES} JOIN members USING (member_id) GROUP BY ALL"""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    buyer_counts = defaultdict(int)
    for member_id, item_id, in_history in query_exact_rows(data_dir, sql):
        (train_items if in_history else holdout_items)[member_id].add(item_id)
        buyer_counts[item_id] += in_history
    best_sellers = sorted(
        filter(buyer_counts.get, buyer_counts),
        key=lambda item: (-buyer_counts[item], item),
    )

    tables = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    split = recommendations.split_history(*tables, queries.QUARTER_START)
    recs_df, metrics = recommendations.recommend_and_score(*split)
    recs_by_member = defaultdict(list)
    for member_id, *rec in sorted(collect_rows(recs_df)):
        recs_by_member[member_id].append(rec)
    assert recs_by_member.keys() == train_items.keys()

    num_evaluated = hits = baseline_hits = 0
    for member_id, member_recs in recs_by_member.items():
        ranks, items, scores = zip(*member_recs)
        unseen = [item for item in best_sellers if item not in train_items[member_id]]
        assert (
            ranks == tuple(range(1, 11)) and len(set(unseen).intersection(items)) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        num_evaluated += bool(holdout_items[member_id])
        hits += not holdout_items[member_id].isdisjoint(items)
        baseline_hits += not holdout_items[member_id].isdisjoint(unseen[:10])
    assert metrics == (num_evaluated, hits, baseline_hits)
    assert hits >= 1.25 * baseline_hits


def test_recommends_remaining_items_when_member_bought_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 7)
    purchased = {1: range(30), 2: set(range(30)) - {3, 28}, 3: range(26)}
    pairs = [
        (member_id, item) for member_id, items in purchased.items() for item in items
    ]
    history = make_df(spark, "member_id long, item_id long", pairs)
    recs_df = recommendations.recommend_items(
        history, recommendations.compute_item_popularity(history), k=4
    )
    expected = [(2, 3), (2, 28), (3, 26), (3, 27), (3, 28), (3, 29)]
    assert_rows(recs_df.select("member_id", "item_id"), expected)
    assert_rows(recs_df.select("item_rank"), zip([1, 2, 1, 2, 3, 4]))


def test_lapse_model_meets_auc_and_calibration_targets_without_leakage(spark, data_dir):
    purchases, members = read_tables(spark, data_dir, "purchases", "members")
    quarter = queries.QUARTER_START, queries.QUARTER_END
    predictions = lapse.predict_member_lapse(purchases, members, *quarter)
    _, probs, lapsed = map(np.array, zip(*collect_rows(predictions)))
    auc = (np.sign(probs[lapsed][:, None] - probs[~lapsed]).mean() + 1) / 2
    assert auc >= 0.8 and abs(probs.mean() - lapsed.mean()) <= 0.1
    expected = len(probs), lapsed.mean(), probs.mean(), auc
    assert lapse.evaluate_lapse_predictions(predictions) == pytest.approx(
        expected, abs=0.005
    )

    history = purchases.filter(col("transaction_ts") < utc(quarter[0]))
    no_holdout_df = lapse.predict_member_lapse(history, members, *quarter).drop(
        "lapsed"
    )
    assert dict(collect_rows(no_holdout_df)) == pytest.approx(
        dict(collect_rows(predictions.drop("lapsed")))
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    rows = np.array(collect_rows(queries.segment_members(spark, data_dir)), dtype=float)
    log_features = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    "prices", [["1.00"], ["0.00", "-1.00"], ["1.00", "1.00", "9.00"]]
)
def test_few_distinct_buyer_profiles_get_one_segment_each(spark, prices):
    members = make_df(spark, "members", map(member, range(len(prices))))
    purchases = make_df(
        spark, "purchases", [make_purchase(n, n, price=p) for n, p in enumerate(prices)]
    )
    rows = collect_rows(segments.segment_members(purchases, members, "2026-07-01"))
    assignments = {(max(spent, 0), segment) for *_, spent, segment in rows}
    assert (
        len(assignments)
        == len(dict(assignments))
        == len(set(dict(assignments).values()))
    )


def test_forecasts_beat_naive_baseline_without_leakage(spark, large_data_dir):
    start = f"TIMESTAMPTZ '{queries.FORECAST_START}'"
    sql = f"""SELECT item_id, coalesce(sum(quantity) FILTER (period = -1), 0)::bigint,
            coalesce(sum(quantity) FILTER (period = 0), 0)::bigint
        FROM catalog_items LEFT JOIN (
            SELECT *, floor(epoch(transaction_ts - {start}) / 86400 / 28) AS period FROM {SALES}
        ) USING (item_id) GROUP BY 1"""
    forecasts = queries.forecast_item_demand(spark, large_data_dir)
    assert_rows(forecasts.drop("forecast_units"), query_exact_rows(large_data_dir, sql))
    _, previous, actual, forecast = map(np.array, zip(*collect_rows(forecasts)))
    errors = abs(forecast - actual).sum(), abs(previous - actual).sum()
    assert forecast.min() >= 0 and errors[0] < errors[1]
    assert demand.evaluate_forecasts(forecasts) == pytest.approx(errors)

    catalog, purchases, lines = read_tables(
        spark, large_data_dir, *WAREHOUSE_TABLES[1:]
    )
    history = purchases.filter(col("transaction_ts") < utc(queries.FORECAST_START))
    no_holdout_df = demand.forecast_item_demand(
        catalog, history, lines, queries.FORECAST_START
    )
    assert collect_multiset(no_holdout_df.drop("actual_units")) == collect_multiset(
        forecasts.drop("actual_units")
    )


def test_preference_clustering_uses_long_tail_items(spark):
    popular_pairs = [
        (100 + buyer, 1000 + item) for buyer in range(20) for item in range(4200)
    ]
    long_tail_pairs = [
        (buyer, 20 * (buyer % 2) + item)
        for buyer in range(36)
        for item in range(18)
        if item != buyer // 2
    ]
    history = make_df(
        spark, "member_id long, item_id long", popular_pairs + long_tail_pairs
    )
    clusters = recommendations.cluster_members_by_preference(
        history, recommendations.compute_item_popularity(history)
    )
    by_cluster = clusters.filter("member_id < 100").groupBy("taste_group")
    assert {
        n for _, n in by_cluster.agg(expr("count(DISTINCT member_id % 2)")).collect()
    } == {1}


def test_forecast_includes_sales_from_earlier_years(spark):
    catalog = make_df(spark, "item_id long", [(1,), (2,), (3,)])
    purchases = make_df(
        spark,
        "purchases",
        [make_purchase(1, at="2024-01-01"), make_purchase(2, at="2026-06-01")],
    )
    lines = make_df(
        spark, "transaction_id long, item_id long, quantity int", [(1, 1, 5), (2, 2, 5)]
    )
    forecasts = demand.forecast_item_demand(catalog, purchases, lines, "2026-06-03")
    assert_rows(forecasts.filter("forecast_units > 0").select("item_id"), [(1,), (2,)])
