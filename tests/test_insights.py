"""Questions about customers, products and past reports: reference SQL, and small rows made up for their laws."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from strata.operators import baskets, forecast, history, matching, scores
from strata.plans import dashboard, gold, insights, insights_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same

CASES = {
    "match_duplicate_customers": (insights.match_duplicate_customers, insights_sql.MATCH_DUPLICATE_CUSTOMERS_SQL),
    "dim_product_history": (insights.dim_product_history, insights_sql.DIM_PRODUCT_HISTORY_SQL),
    "monthly_sales_restatement": (insights.monthly_sales_restatement, insights_sql.MONTHLY_SALES_RESTATEMENT_SQL),
    "explain_sales_gap": (insights.explain_sales_gap, insights_sql.EXPLAIN_SALES_GAP_SQL),
    "product_profit": (insights.product_profit, insights_sql.PRODUCT_PROFIT_SQL),
    "products_bought_together": (insights.products_bought_together, insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_value_scores": (insights.customer_value_scores, insights_sql.CUSTOMER_VALUE_SCORES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    assert_same(query(spark, sf_dir(folder)), sf_dir(folder), sql, ())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_past_year(spark, folder):
    sales = defaultdict(int)
    for r in dashboard.sales_by_category_month(spark, sf_dir(folder)).collect():
        sales[r.product_category, r.order_year, r.order_month] = r.units_sold
    rows = insights.category_demand_forecast(spark, sf_dir(folder)).collect()
    tested = [r for r in rows if r.actual_units is not None]
    assert len(rows) == 2 * len(tested) == 24 * len({key[0] for key in sales})
    assert all(r.actual_units == sales[r.product_category, r.order_year, r.order_month] for r in tested)
    assert all(r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - r.actual_units) for r in tested)
    assert error <= sum(abs(sales[r.product_category, r.order_year - 1, r.order_month] - r.actual_units) for r in tested)


def test_seasons_are_found_and_noise_is_not():
    seasonal = {m: 100 + 50 * (m % 12 == 11) for m in range(48)}
    factors = forecast.seasonal_factors(seasonal, 47)
    assert factors[11] == pytest.approx(150 / (1250 / 12)) and factors[0] == pytest.approx(100 / (1250 / 12))
    noise = dict(enumerate(np.random.default_rng(1).poisson(50, 60).tolist()))
    assert max(abs(f - 1) for f in forecast.seasonal_factors(noise, 59)) < 0.1
    assert forecast.seasonal_factors({5: 10}, 5) == forecast.seasonal_factors({}, 0) == [1.0] * 12


def test_matches_chain_and_ignore_case(spark):
    # Invented people.
    people = [
        (5, "Ana", "Groß", "ana@x.example", "1"), (3, "ANA ", "GROSS", None, " 1"), (9, "ana", "groß", "ANA@X.example", "2"),
        (7, "Ana", "Gross", "other@x.example", "2"), (1, "Aná", "Groß", "ana@x.example", "1"), (2, "Ana", "Groß", " ", None), (4, "Ana", "Groß", "", None),
    ]
    schema = "customer_id long, first_name string, last_name string, email_address string, phone string"
    got = {r.customer_id: (r.person_id, r.record_count) for r in matching.match_customers(spark.createDataFrame(people, schema)).collect()}
    assert got == {5: (3, 4), 3: (3, 4), 9: (3, 4), 7: (3, 4), 1: (1, 1), 2: (2, 1), 4: (4, 1)}
    assert matching.match_customers(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("part", [3, 1000])
def test_pairs_of_a_huge_order_are_split_and_counted_once(spark, part):
    orders = {1: range(40), 2: [3, 5], 3: [5], 4: [3, 5, 39]}
    rows = [(order, product) for order, products in orders.items() for product in products]
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    got = baskets.product_pairs(spark.createDataFrame(rows, "sales_order_id long, product_id long"), part).collect()
    assert {(r.product_id_a, r.product_id_b): r.orders_together for r in got} == want and len(got) == len(want)


def test_values_at_ranks_are_those_of_a_sort(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.integers(-(10**15), 10**15, 300), [7] * 200, [None] * 5]).tolist()
    ranks = [1, 2, 100, 250, 499, 500]
    df = spark.createDataFrame([(v, 4) for v in values], "a long, b long")
    ordered = sorted(v for v in values if v is not None)
    assert scores.values_at_ranks(df, ["a", "b"], ranks) == {"a": [ordered[r - 1] for r in ranks], "b": [4] * 6}


def test_scores_need_no_order_over_customers(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [(k, day + dt.timedelta(days=k // 2, microseconds=k % 2), 1, Decimal(k)) for k in range(10)]
    totals = spark.createDataFrame(rows, "customer_id long, last_order_date timestamp_ntz, order_count long, net_sales decimal(38,2)")
    scored = scores.customer_value_scores(totals)
    assert "Window" not in scored._jdf.queryExecution().toString()
    assert [(r.recency_score, r.frequency_score, r.value_score) for r in scored.orderBy("customer_id").collect()] == [(1 + k // 2, 1, 1 + k // 2) for k in range(10)]
    assert scores.customer_value_scores(totals.limit(0)).count() == 0


def test_an_invalid_version_leaves_a_gap(spark):
    at = lambda month: dt.datetime(2024, month, 1)
    versions = [(1, "Bell", 5, at(1)), (1, None, 6, at(3)), (1, "Bell", 7, at(5)), (1, "Bell", 7, at(5)), (2, "Lamp", -1, at(1)), (None, "Lock", 1, at(1))]
    rows = [(k, name, "n", Decimal(1), Decimal(price), str(i), when) for i, (k, name, price, when) in enumerate(versions)]
    raw = spark.createDataFrame(rows, "ProductID long, Name string, ProductNumber string, StandardCost decimal(19,4), ListPrice decimal(19,4), rowguid string, ModifiedDate timestamp_ntz")
    got = history.product_history(raw).orderBy("valid_from").collect()
    assert [(r.list_price, r.valid_from, r.valid_to, r.is_current) for r in got] == [(5, at(1), at(3), False), (7, at(5), None, True)]


def test_current_side_of_the_restatement_is_the_monthly_summary(spark):
    now = {(r.order_year, r.order_month): r.net_sales for r in gold.monthly_sales_summary(spark, sf_dir("sf0.001")).collect()}
    restated = insights.monthly_sales_restatement(spark, sf_dir("sf0.001")).collect()
    assert {(r.order_year, r.order_month): r.current_net_sales for r in restated if r.current_net_sales} == {k: v for k, v in now.items() if v}
