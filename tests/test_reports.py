"""Tests for report business rules, sort orders, approximate aggregates and the report pack."""

from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tallyhouse.reports import (
    estimates,
    exploration,
    kpis,
    magnitude,
    magnitude_sql,
    pack,
    ranking,
    scorecards,
)
from tallyhouse.reports.products import product_profit_trend
from tallyhouse.reports.top import top_products_sales_gap
from tallyhouse.sources.datasets import Star
from tests.support import (
    assert_matches_sql,
    customer,
    line,
    product,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def star_of(tmp_path):
    def write_star_schema(lines, customers=(), products=()):
        data_dir = tmp_path / f"star{len(list(tmp_path.iterdir()))}"
        tables = {
            "fact_orders": lines,
            "dim_customers": customers,
            "dim_products": products,
        }
        return write_tables(data_dir, **tables)

    return write_star_schema


@pytest.mark.parametrize(
    ("days", "mean"), [([3, 4, None], 3), ([-3, -4], -3), ([None], None)]
)
def test_mean_shipping_days_are_truncated_toward_zero(spark, star_of, days, mean):
    data_dir = star_of(
        [line(order_id, days=ship_days) for order_id, ship_days in enumerate(days)]
    )
    assert kpis.kpi_avg_days_to_ship(spark, data_dir).first()[0] == mean


def test_empty_star_schema_yields_zero_counts_and_null_measures(spark, star_of):
    measures = dict(kpis.kpi_report(spark, star_of([])).collect())
    assert list(measures) == list(kpis.LABELS.values())
    assert {label: value for label, value in measures.items() if value is not None} == {
        "Total Orders": 0,
        "Total Customers": 0,
        "Total Customers Ordered": 0,
        "Total Products": 0,
        "Total Products Ordered": 0,
    }


def test_large_amounts_are_summed_without_precision_loss(spark, star_of):
    amounts = [
        Decimal(text) for text in ("99999999.99", "99999999.97", "-70368744.17", "0.29")
    ]
    data_dir = star_of(
        [line(n, gross_sales=a, discount=a) for n, a in enumerate(amounts)]
    )
    expected_discount = 100 * sum(amount * amount for amount in amounts) / sum(amounts)
    year_row = magnitude.magnitude_year(spark, data_dir).first()
    assert year_row.total_gross_sales == sum(amounts)
    assert year_row.weighted_discount_pct == float(round(expected_discount, 2))


def test_unmatched_customer_keys_are_grouped_with_null_locations(spark, star_of):
    data_dir = star_of([line(1, 1, 1), line(1, 404, 2)], customers=[customer(1, None)])
    city_df = magnitude.magnitude_city(spark, data_dir)
    assert collect_sorted_rows(
        city_df, "country", "city", "total_customers_ordered", "total_orders"
    ) == [(None, None, 2, 1)]


def test_date_range_counts_year_boundaries_crossed(spark, star_of):
    data_dir = star_of([line(1, on=date(2020, 12, 31)), line(2, on=date(2021, 1, 1))])
    assert (
        exploration.explore_date_range(spark, data_dir).first().order_date_scope_yr == 1
    )


def test_country_ranking_uses_dense_rank_and_keeps_ties(spark, star_of):
    sales = dict(zip("ABCDE", [9, 9, 7, 5, 3]))
    data_dir = star_of(
        [
            line(key, key, gross_sales=amount)
            for key, amount in enumerate(sales.values())
        ],
        customers=[customer(key, country) for key, country in enumerate(sales)],
    )
    ranks = collect_sorted_rows(
        ranking.rank_country_sales(spark, data_dir), "country", "rank_sales"
    )
    assert ranks == [("A", 1), ("B", 1), ("C", 2), ("D", 3)]


def test_top_products_break_ties_by_name_and_rank_profit_globally(spark, star_of):
    names = "LKJIHGFEDCBA"
    data_dir = star_of(
        [line(1, 1, key, profit=-key) for key in range(12)],
        products=[product(key, product_name=name) for key, name in enumerate(names)],
    )
    top_products_df = top_products_sales_gap(spark, data_dir)
    actual = collect_sorted_rows(
        top_products_df, "rank_sales", "product_name", "rank_profit"
    )
    assert actual == [(n + 1, name, 12 - n) for n, name in enumerate("ABCDEFGHIJ")]


def test_no_sales_ranks_above_a_loss_for_countries_but_not_categories(spark, star_of):
    data_dir = star_of(
        [line(1, profit=-5)],
        customers=[customer(1, "Losing"), customer(2, "Idle")],
        products=[product(1, "Losing"), product(2, "Idle")],
    )
    country_df = scorecards.rank_country_scorecard(spark, data_dir)
    category_df = scorecards.rank_category_scorecard(spark, data_dir)
    assert collect_sorted_rows(country_df, "rank_profit", "country") == [
        (1, "Idle"),
        (2, "Losing"),
    ]
    assert collect_sorted_rows(category_df, "rank_profit", "category") == [
        (1, "Losing"),
        (2, "Idle"),
    ]


def test_profit_trend_treats_missing_years_as_zero_profit(spark, star_of):
    profits = {
        1: {2020: -1, 2022: 2},
        2: {2020: 3, 2022: 3},
        3: {2021: 1},
        4: {2020: 2, 2021: 1.99},
    }
    lines = [
        line(year, 1, key, on=date(year, 6, 1), profit=profit)
        for key, profit_by_year in profits.items()
        for year, profit in profit_by_year.items()
    ]
    trend_df = product_profit_trend(
        spark, star_of(lines, products=map(product, profits))
    )
    assert collect_sorted_rows(
        trend_df, "product_name", "trend", "profit_slope", "best_year"
    ) == [
        ("Product 1", "INCREASING", Decimal("1.5"), 2022),
        ("Product 2", "MIXED", 0, 2020),
        ("Product 3", "SINGLE_YEAR", None, 2021),
        ("Product 4", "DECREASING", Decimal("-0.01"), 2020),
    ]


SORT_ORDERS = {
    magnitude.magnitude_country: "-total_gross_sales",
    magnitude.magnitude_city: "country -total_gross_sales",
    magnitude.magnitude_category: "-total_profit",
    magnitude.magnitude_subcategory: "category -total_profit",
    magnitude.magnitude_product: "category sub_category -total_profit",
    magnitude.magnitude_year: "-total_gross_sales",
    magnitude.magnitude_month: "-order_date_year -total_gross_sales",
    magnitude.magnitude_category_year: "category -total_profit",
    magnitude.magnitude_subcategory_year: "category sub_category -total_profit",
    magnitude.magnitude_product_year: "category sub_category product_name -total_profit",
    exploration.explore_columns: "table_name ordinal_position",
    exploration.explore_product_hierarchy: "category sub_category product_name",
}


@pytest.mark.parametrize("report", SORT_ORDERS)
def test_reports_are_sorted_with_nulls_first(spark, awkward_dir, report):
    def get_sort_key(row):
        return [
            (
                -row[name[1:]]
                if name.startswith("-")
                else (row[name] is not None, row[name] or "")
            )
            for name in SORT_ORDERS[report].split()
        ]

    sort_keys = [get_sort_key(row) for row in report(spark, awkward_dir).collect()]
    assert len(sort_keys) > 2
    assert sort_keys == sorted(sort_keys)


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request, sample_dir, awkward_dir):
    return sample_dir("0.1") if request.param == "sample" else awkward_dir


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    _, exact_rows = run_sql(
        any_dir,
        """SELECT country, period, count(*), count(DISTINCT customer_key),
                  count(DISTINCT product_key), count(DISTINCT order_id)
           FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'),
                                   'ALL']) AS period
                 FROM fact_orders LEFT JOIN dim_customers USING (customer_key))
           GROUP BY ALL""",
    )
    approx_rows = estimates.approx_distinct_by_period(spark, any_dir).collect()
    actual = {row[:2]: row[2:] for row in approx_rows}
    assert len(actual) == len(exact_rows)
    for country, period, line_count, *distinct_counts in exact_rows:
        assert actual[country, period][0] == line_count
        assert actual[country, period][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_approx_quantiles_are_actual_order_values_within_rank_tolerance(spark, any_dir):
    _, orders = run_sql(
        any_dir,
        """SELECT year(min(order_date)), sum(net_sales)
           FROM fact_orders GROUP BY order_id ORDER BY ALL""",
    )
    values = {
        year: [row[1] for row in rows]
        for year, rows in groupby(orders, lambda row: row[0])
    }
    actual = estimates.approx_order_value_quantiles(spark, any_dir).collect()
    assert {row[:2] for row in actual} == {
        (y, p) for y in values for p in (25, 50, 75, 90, 99)
    }
    for year, percentile, count, estimate in actual:
        ranks = [
            rank
            for rank, value in enumerate(values[year], start=1)
            if value == estimate
        ]
        assert count == len(values[year])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_pack_is_replaced_atomically_only_if_it_reconciles(
    spark, star_of, tmp_path, monkeypatch
):
    def read_published_totals():
        published = pack.ReportPack(spark, report_pack.path)
        year_total = published.read("magnitude_year").first().total_gross_sales
        return {
            year_total,
            *(row.total_gross_sales for row in published.manifest.read().collect()),
        }

    small, large = (
        Star(spark, star_of([line(1, gross_sales=amount)])) for amount in (5, 70)
    )
    report_pack = pack.ReportPack(spark, f"{tmp_path}/reports")
    report_pack.publish(small)
    report_pack.publish(large)
    assert read_published_totals() == {70}

    bad_kpi_df = kpis.key_measures(small).withColumn(
        "measure_value", col("measure_value") + 0.01
    )
    monkeypatch.setattr(pack, "key_measures", lambda star: bad_kpi_df)
    with pytest.raises(pack.ReconciliationError, match="kpi_report"):
        report_pack.publish(small)
    assert read_published_totals() == {70}
    assert len(list(tmp_path.glob("reports/pack-*"))) == 2


def test_pack_for_large_star_schema_matches_sql(
    spark, awkward_dir, as_if_large, tmp_path
):
    report_pack = pack.ReportPack(spark, str(tmp_path))
    report_pack.publish(Star(spark, awkward_dir))
    for name in magnitude.BREAKDOWNS:
        assert_matches_sql(
            report_pack.read(name), awkward_dir, getattr(magnitude_sql, name.upper())
        )
