"""Test that models beat baselines on a time-based holdout, avoid leakage and handle tiny inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import sizing
from tallyhouse.learning import recommendations
from tallyhouse.learning.categories import learn_product_category, predict_categories
from tallyhouse.learning.forecast import learn_sales_forecast
from tallyhouse.learning.lapse import predict_lapse_scores, learn_customer_lapse
from tallyhouse.learning.line_profit import learn_line_profit
from tallyhouse.learning.recommendations import learn_product_recommendations, recommend
from tallyhouse.learning.segments import learn_customer_segments
from tallyhouse.schemas import DIM_PRODUCTS
from tallyhouse.sources.datasets import Star
from tests.support import (
    make_df,
    line,
    product,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

CUTOFF_DATE_SQL = "(SELECT max(order_date) - 180 FROM fact_orders)"


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("0.1")


def fetch_rows(data_dir, statement):
    return run_sql(data_dir, statement)[1]


def test_line_profit_beats_constant_margin_baseline(spark, data_dir):
    baseline = fetch_rows(
        data_dir,
        """WITH lines AS (SELECT *, year(order_date) = year(max(order_date) OVER ()) AS held_out
                          FROM fact_orders)
           SELECT order_id, product_key, profit,
                  gross_sales * (SELECT sum(profit) / sum(gross_sales)
                                 FROM lines WHERE NOT held_out)
           FROM lines WHERE held_out ORDER BY ALL""",
    )
    predictions = collect_sorted_rows(learn_line_profit(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    error, baseline_error = (
        sum(abs(float(r[2]) - r[3]) for r in rows) for rows in (predictions, baseline)
    )
    assert error < 0.6 * baseline_error


def test_line_profit_trains_on_prior_years_only(spark, tmp_path):
    train_date = date(2023, 5, 1)
    lines = [
        line(1, on=train_date, gross_sales=100, discount=0, profit=40),
        line(2, on=train_date, gross_sales=200, discount=0.2, profit=40),
        line(3, gross_sales=50, discount=0.1, profit=-999),
        line(4, 1, 404, gross_sales=50, discount=0.1, profit=999),
    ]
    data_dir = write_tables(tmp_path, fact_orders=lines, dim_products=[product(1)])
    predictions = collect_sorted_rows(
        learn_line_profit(spark, data_dir), "order_id", "predicted_profit"
    )
    assert dict(predictions) == pytest.approx({3: 15, 4: 15}, 0.01)


def test_lapse_scores_separate_lapsed_from_retained_customers(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        f"""SELECT customer_key, max(order_date) <= {CUTOFF_DATE_SQL} FROM fact_orders
            GROUP BY customer_key HAVING min(order_date) <= {CUTOFF_DATE_SQL} ORDER BY ALL""",
    )
    predictions = collect_sorted_rows(learn_customer_lapse(spark, data_dir))
    assert [row[:2] for row in predictions] == expected
    assert all(0 <= row[2] <= 1 for row in predictions)
    lapsed, retained = (
        np.array([r[2] for r in predictions if r[1] is label])
        for label in (True, False)
    )
    area_under_roc = (1 + np.sign(lapsed[:, None] - retained).mean()) / 2
    assert area_under_roc > 0.78


def test_lapse_scores_ignore_orders_after_cutoff(spark, sample_dir):
    fact_df = Star(spark, sample_dir("0.001")).fact
    cutoff = date(2024, 1, 1)
    with_future, without_future = (
        dict(
            collect_sorted_rows(
                predict_lapse_scores(df, cutoff), "customer_key", "lapse_score"
            )
        )
        for df in (fact_df, fact_df.filter(col("order_date") <= cutoff))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


@pytest.mark.parametrize("scale", ["0.001", "0.01", "0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir, scale):
    result = np.array(
        learn_customer_segments(spark, sample_dir(scale)).collect(), dtype=float
    )
    log_features = np.log1p(result[:, 1:4].clip(0))
    segments = result[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_segments_include_rfm_features(spark, tmp_path):
    lines = [
        line(1, 1, 1, on=date(2024, 1, 1), net_sales="0.10"),
        line(1, 1, 2, on=date(2024, 1, 3), net_sales="0.20"),
        line(2, 2, 1, on=date(2024, 1, 5), net_sales=-7),
        line(3, 2, 1, on=date(2024, 3, 1), net_sales=2),
    ]
    segments_df = learn_customer_segments(
        spark, write_tables(tmp_path, fact_orders=lines)
    )
    assert collect_sorted_rows(segments_df.drop("segment")) == [
        (1, 58, 1, Decimal("0.30")),
        (2, 0, 2, -5),
    ]


def test_forecast_beats_prior_year_mean_baseline(spark, data_dir):
    means = fetch_rows(
        data_dir,
        """WITH lines AS (SELECT *, date_diff('month', order_date, max(order_date) OVER ()) AS age
                          FROM fact_orders LEFT JOIN dim_products USING (product_key))
           SELECT category, sub_category, coalesce(sum(gross_sales) FILTER (age < 18), 0) / 12,
                  coalesce(any_value(recent), 0)
           FROM (SELECT *, sum(gross_sales) FILTER (age < 6)
                           OVER (PARTITION BY category, sub_category) AS recent FROM lines)
           WHERE age >= 6 GROUP BY ALL""",
    )
    baseline = {row[:2]: row[2] for row in means}
    forecasts = learn_sales_forecast(spark, data_dir).collect()
    assert Counter(row[:2] for row in forecasts) == dict.fromkeys(baseline, 6)
    assert sum(row.actual_gross_sales for row in forecasts) == sum(
        row[3] for row in means
    )
    error = sum(abs(float(row[3]) - row.forecast_gross_sales) for row in forecasts)
    assert error < 0.6 * sum(
        abs(float(row[3]) - baseline[row[:2]]) for row in forecasts
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark, tmp_path):
    def sales(month):
        return round(1000 * 1.02**month * (2 if month % 12 == 11 else 1), 2)

    lines = [
        line(
            n,
            on=date(2020 + n // 12, n % 12 + 1, 9),
            gross_sales=sales(n) if n < 30 else 1,
        )
        for n in range(36)
    ]
    forecasts = collect_sorted_rows(
        learn_sales_forecast(spark, write_tables(tmp_path, fact_orders=lines))
    )
    assert [row[:4] for row in forecasts] == [
        (None, None, date(2022, m, 1), 1) for m in range(7, 13)
    ]
    assert [row[4] for row in forecasts] == pytest.approx(
        [sales(n) for n in range(30, 36)], rel=1e-4
    )


def group_purchases_by_customer(lines):
    purchases = defaultdict(set)
    for row in lines:
        purchases[row["customer_key"]].add(row["product_key"])
    return purchases


def assert_valid_recommendations(recs, purchases):
    catalog = set().union(*purchases.values())
    slots = defaultdict(dict)
    for customer_key, slot, product_key in recs:
        slots[customer_key][slot] = product_key
    assert set(slots) <= set(purchases)
    for customer_key, purchased in purchases.items():
        recommended = set(slots[customer_key].values())
        assert len(recommended) == min(10, len(catalog) - len(purchased))
        assert sorted(slots[customer_key]) == list(range(1, len(recommended) + 1))
        assert recommended <= catalog and not recommended & purchased


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    lines = read_rows(data_dir, "fact_orders")
    cutoff = max(row["order_date"] for row in lines) - timedelta(180)
    train = group_purchases_by_customer(
        row for row in lines if row["order_date"] <= cutoff
    )
    holdout = group_purchases_by_customer(
        row for row in lines if row["order_date"] > cutoff
    )
    recs = learn_product_recommendations(spark, data_dir).collect()
    assert_valid_recommendations(recs, train)

    buyer_counts = Counter(key for purchased in train.values() for key in purchased)
    ranking = sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key))
    best_sellers = {
        customer: [
            key for key in ranking[: len(purchased) + 10] if key not in purchased
        ][:10]
        for customer, purchased in train.items()
    }
    assert (
        np.mean([key not in best_sellers[customer] for customer, _, key in recs])
        >= 0.05
    )
    baseline_hits = sum(
        len(holdout[customer].intersection(keys))
        for customer, keys in best_sellers.items()
    )
    assert (
        sum(key in holdout[customer] for customer, _, key in recs) > 1.2 * baseline_hits
    )


def test_recommendations_are_independent_of_partition_size(
    spark, tmp_path, monkeypatch
):
    lines = [
        line(order, order, (order + step) % 40)
        for order in range(200)
        for step in (0, 1, 3)
    ]
    fact_df = Star(spark, write_tables(tmp_path, fact_orders=lines)).fact
    cutoff = date(2024, 1, 1)
    expected = collect_sorted_rows(recommend(fact_df, cutoff))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_SHARE", 1, raising=False)
    recs = collect_sorted_rows(recommend(fact_df, cutoff), "*", spark_partition_id())
    assert [row[:3] for row in recs] == expected
    assert len(recs) == 2_000
    assert max(Counter(row[3] for row in recs).values()) <= 200


def test_recommendations_are_limited_by_catalog_and_ignore_orders_after_cutoff(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_RUN", 3)
    fact_df = Star(spark, awkward_dir).fact
    cutoff = date(2022, 6, 1)
    recs = collect_sorted_rows(recommend(fact_df, cutoff))
    train_rows = (
        row
        for row in read_rows(awkward_dir, "fact_orders")
        if row["order_date"] <= cutoff
    )
    assert_valid_recommendations(recs, group_purchases_by_customer(train_rows))
    assert recs == collect_sorted_rows(
        recommend(fact_df.filter(col("order_date") <= cutoff), cutoff)
    )


@pytest.mark.parametrize("size", [40, 300], ids=["long orders", "bulk orders"])
def test_recommendations_use_all_product_pairs_in_large_orders(spark, size):
    day = date(2024, 1, 1)
    orders = [(1, range(size))] * 3 + [(2, range(25))]
    orders += [(3, [best_seller]) for best_seller in range(1_000, 1_010)] * 4
    lines = [
        (n, customer, key, day)
        for n, (customer, keys) in enumerate(orders)
        for key in keys
    ]
    schema = "order_id long, customer_key long, product_key long, order_date date"
    recs_df = recommend(make_df(spark, lines, schema), day).filter("customer_key = 2")
    assert collect_sorted_rows(recs_df, "slot", "product_key") == list(
        enumerate(range(25, 35), start=1)
    )


def test_predicts_category_from_product_name(spark, data_dir):
    predictions = learn_product_category(spark, data_dir).collect()
    assert len(predictions) == len(read_rows(data_dir, "dim_products"))
    assert {row[2] for row in predictions} == {
        "Office Supplies",
        "Furniture",
        "Technology",
    }
    assert (
        np.mean([label == predicted for _, label, predicted in predictions if label])
        > 0.9
    )


def test_category_prediction_ignores_own_label_and_is_case_insensitive(spark):
    examples = [("Oak Desk", "Furniture")] * 4 + [("Slim Mouse", " technology ")] * 4
    examples += [
        ("Zorblat Quenix DESK", "Technology"),
        ("slim mouse", "Tech."),
        ("42", "Toys"),
    ]
    products = [
        product(key, label, product_name=name)
        for key, (name, label) in enumerate(examples)
    ]
    predictions = collect_sorted_rows(
        predict_categories(make_df(spark, products, DIM_PRODUCTS))
    )
    assert predictions[7:10] == [
        (7, "Technology", "Technology"),
        (8, "Technology", "Furniture"),
        (9, None, "Technology"),
    ]
    assert predictions[10][2] is not None


MODELS = [
    learn_line_profit,
    learn_customer_lapse,
    learn_customer_segments,
    learn_sales_forecast,
    learn_product_recommendations,
    learn_product_category,
]


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("years", [[], [2020, 2024]], ids=["no lines", "two lines"])
def test_models_handle_empty_and_minimal_input(spark, tmp_path, model, years):
    lines = [line(year, on=date(year, 1, 1)) for year in years]
    data_dir = write_tables(
        tmp_path, fact_orders=lines, dim_products=[product(1)] if years else []
    )
    for row in model(spark, data_dir).collect():
        assert row[-1] is not None
        assert not isinstance(row[-1], float) or np.isfinite(row[-1])
