"""Operators on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.text import snake_case, snake_case_names
from strata.operators import clean, dedup, quality, star, summaries
from strata.plans.silver import clean_table
from strata.specs import SALES_SPECS
from tests.oracle import canonical

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


@pytest.mark.parametrize(
    "name,expected",
    [
        ("CustomerID", "customer_id"),
        ("SalesOrderDetailID", "sales_order_detail_id"),
        ("AddressLine1", "address_line1"),
        ("ThumbNailPhoto", "thumb_nail_photo"),
        ("rowguid", "rowguid"),
        ("_processed_at", "processed_at"),
        ("HTTPServer", "httpserver"),
        ("Order_Date", "order__date"),
        ("Order Date", "order _date"),
        ("GrößeÄndern", "größe_ändern"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_snake_case_collision_names_the_column():
    with pytest.raises(ValueError, match="customer_id"):
        snake_case_names(["CustomerID", "customer_id"])


def test_trim_strings_only_removes_spaces(spark):
    # made-up text values exercising each kind of white space
    df = spark.createDataFrame(
        [(1, "  Ada ", "\tTab\t"), (2, "   ", " nbsp "), (3, None, " in ner ")],
        "id int, a string, b string",
    )
    rows = clean.trim_strings(df).orderBy("id").collect()
    assert [(r.a, r.b) for r in rows] == [("Ada", "\tTab\t"), ("", " nbsp "), (None, "in ner")]
    twice = clean.trim_strings(clean.trim_strings(df))
    assert sorted(twice.collect()) == sorted(clean.trim_strings(df).collect())


def test_parse_date_columns(spark):
    texts = ["2021-01-02", "2021-01-02 03:04:05.123", "2021-01-02T03:04:05", "02/01/2021", "", "n/a",
             "2021", "2021-02-30", None]
    df = spark.createDataFrame([(i, t, t, T1) for i, t in enumerate(texts)],
                               "id int, SellStartDate string, Note string, ModifiedDate timestamp_ntz")
    out = clean.parse_date_columns(df)
    assert dict(out.dtypes)["SellStartDate"] == "timestamp"
    assert dict(out.dtypes)["Note"] == "string"
    assert dict(out.dtypes)["ModifiedDate"] == "timestamp_ntz"
    got = [r.SellStartDate for r in out.orderBy("id").collect()]
    assert got[:3] == [dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 2, 3, 4, 5, 123000), dt.datetime(2021, 1, 2, 3, 4, 5)]
    assert got[3:] == [None] * 6


def test_trim_postal_code_turns_numbers_into_text(spark):
    df = spark.createDataFrame([(1, 1234), (2, None)], "AddressID int, PostalCode int")
    out = clean.trim_postal_code(df)
    assert dict(out.dtypes)["PostalCode"] == "string"
    assert [r.PostalCode for r in out.orderBy("AddressID").collect()] == ["1234", None]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "SalesOrderID bigint, SalesOrderDetailID bigint, OrderQty smallint, rowguid string, ModifiedDate timestamp_ntz"
    )


def test_dedup_keeps_latest_and_groups_null_keys(spark):
    df = _lines(spark, [
        (1, 1, 1, "g1", T1), (1, 1, 5, "g1", T2), (1, 1, 5, "g1", T2),
        (None, 1, 2, "g2", T1), (None, 1, 3, "g3", T2),
        (2, 1, 7, "g4", T1),
    ])
    out = dedup.dedup_by_key(df, ["SalesOrderID", "SalesOrderDetailID"])
    got = sorted((r.SalesOrderID or 0, r.OrderQty) for r in out.collect())
    assert got == [(0, 3), (1, 5), (2, 7)]
    again = dedup.dedup_by_key(df.repartition(7), ["SalesOrderID", "SalesOrderDetailID"])
    assert canonical(again.collect()) == canonical(out.collect())


def test_dedup_with_missing_key_columns(spark):
    df = _lines(spark, [(1, 1, 1, "a", T1), (1, 2, 2, "b", T2)])
    assert dedup.dedup_by_key(df.drop("SalesOrderDetailID"), ["SalesOrderID", "SalesOrderDetailID"]).count() == 1
    none = df.drop("SalesOrderID", "SalesOrderDetailID")
    assert dedup.dedup_by_key(none, ["SalesOrderID", "SalesOrderDetailID"]) is none


def test_dedup_plan_limits_groups_before_the_shuffle(spark):
    df = _lines(spark, [(1, 1, 1, "a", T1)])
    plan = dedup.dedup_by_key(df, ["SalesOrderID"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_every_rule_rejects_its_defect(spark):
    spec = SALES_SPECS["SalesOrderDetail"]
    base = dict(SalesOrderID=1, SalesOrderDetailID=1, ProductID=1, OrderQty=1, UnitPrice=Decimal("1"),
                UnitPriceDiscount=Decimal("0"))
    defects = [dict(base)]
    defects.append({**base, "UnitPriceDiscount": Decimal("1.5")})  # passes: no upper bound
    for col in ("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", "UnitPrice", "UnitPriceDiscount"):
        defects.append({**base, col: None})
    defects += [{**base, "OrderQty": 0}, {**base, "OrderQty": -1}, {**base, "UnitPrice": Decimal("-1")},
                {**base, "UnitPriceDiscount": Decimal("-0.1")}]
    schema = ("SalesOrderID bigint, SalesOrderDetailID bigint, ProductID bigint, OrderQty smallint, "
              "UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4)")
    df = spark.createDataFrame([tuple(d.values()) for d in defects], schema)
    assert quality.apply_rules(df, spec.rules).count() == 2


def test_product_rules_let_null_prices_pass(spark):
    df = spark.createDataFrame(
        [(1, "a", None, None), (2, "b", Decimal("-1"), None), (3, None, None, None), (4, "d", Decimal("0"), Decimal("0"))],
        "ProductID bigint, Name string, ListPrice decimal(19,4), StandardCost decimal(19,4)",
    )
    assert sorted(r.ProductID for r in quality.validate_product(df).collect()) == [1, 4]


def test_rule_on_missing_or_differently_cased_column_is_skipped(spark):
    df = spark.createDataFrame([(None, "x")], "customerid bigint, FirstName string")
    assert quality.apply_rules(df, SALES_SPECS["Customer"].rules).count() == 1


def test_reject_counts_cover_every_rule(spark):
    df = spark.createDataFrame([(None, None, "x")], "CustomerID bigint, FirstName string, LastName string")
    rows = {r.rule: r.rejected_rows for r in quality.reject_counts(df, SALES_SPECS["Customer"]).collect()}
    assert rows == {"CustomerID not_null": 1, "FirstName not_null": 1, "LastName not_null": 0}


def test_duplicate_key_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "e")],
                               "k bigint, v string")
    r = quality.duplicate_key_profile(df, "T", ["k"]).first()
    assert (r.total_rows, r.distinct_keys, r.repeated_keys, r.conflicting_keys) == (7, 4, 3, 1)


def test_clean_table_drops_key_whose_latest_row_is_invalid(spark):
    # made-up customers: key 1 was valid, its later version lost the first name
    df = spark.createDataFrame(
        [(1, "Ada", "Lane", "g1", T1), (1, None, "Lane", "g1", T2), (2, "  Bo ", "Moss", "g2", T1),
         (3, "   ", "Nash", "g3", T1), (None, "No", "Key", "g4", T1)],
        "CustomerID bigint, FirstName string, LastName string, rowguid string, ModifiedDate timestamp_ntz",
    )
    out = clean_table(df, SALES_SPECS["Customer"], AT)
    assert sorted((r.CustomerID, r.FirstName) for r in out.collect()) == [(2, "Bo"), (3, "")]
    assert out.columns[-4:] == ["_processed_at", "_source_schema", "_source_table", "_source_layer"]
    assert {r._source_table for r in out.collect()} == {"Customer"}


@pytest.fixture
def star_inputs(spark):
    customer = spark.createDataFrame(
        [(1, "Ms.", "Ada", "Lane"), (2, "MR", "", "Moss")],
        "customer_id bigint, title string, first_name string, last_name string",
    ).withColumns({c: F.lit(None).cast("string") for c in ("middle_name", "company_name", "email_address", "phone")})
    bridge = spark.createDataFrame([(1, 11, "Home"), (1, 10, "Work"), (1, 99, "Old"), (2, 12, "Home")],
                                   "customer_id bigint, address_id bigint, address_type string")
    address = spark.createDataFrame(
        [(10, "Oslo", "0150"), (11, "Lyon", "69001")], "address_id bigint, city string, postal_code string"
    ).withColumns({c: F.lit(None).cast("string") for c in ("address_line1", "address_line2", "state_province", "country_region")})
    header = spark.createDataFrame(
        [(500, 1, dt.datetime(2020, 12, 31)), (501, 3, dt.datetime(2021, 1, 3)), (502, 1, dt.datetime(2021, 1, 4))],
        "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz",
    ).withColumns({
        "due_date": F.col("order_date"), "ship_date": F.col("order_date"), "status": F.lit(5).cast("smallint"),
        **{c: F.lit(0).cast("decimal(19,4)") for c in ("sub_total", "tax_amt", "freight", "total_due")},
    })
    detail = spark.createDataFrame(
        [(500, 1, 100, 2, Decimal("100"), Decimal("0.10")), (500, 2, 101, 1, Decimal("1.005"), Decimal("0")),
         (501, 3, 102, 1, Decimal("10"), Decimal("1.50")), (999, 4, 100, 1, Decimal("100"), Decimal("0"))],
        "sales_order_id bigint, sales_order_detail_id bigint, product_id bigint, order_qty smallint, "
        "unit_price decimal(19,4), unit_price_discount decimal(19,4)",
    )
    return customer, bridge, address, header, detail


def test_dim_customer_takes_lowest_matching_address(spark, star_inputs):
    customer, bridge, address, _, _ = star_inputs
    rows = {r.customer_id: r for r in star.dim_customer(customer, bridge, address, AT).collect()}
    assert (rows[1].city, rows[1].postal_code) == ("Oslo", "0150")
    assert rows[2].city is None and rows[2].first_name == ""
    assert len(rows) == 2


def test_dim_product_takes_ids_from_lookups(spark):
    product = spark.createDataFrame(
        [(100, "Frame", 3, 12), (101, "Bell", 99, None)], "product_id bigint, name string, product_category_id int, product_model_id int"
    ).withColumns({c: F.lit(None).cast("string") for c in ("product_number", "color", "size")}).withColumns(
        {c: F.lit(None).cast("decimal(19,4)") for c in ("standard_cost", "list_price", "weight")})
    category = spark.createDataFrame([(3, "Parts")], "product_category_id int, name string")
    model = spark.createDataFrame([(12, "M1")], "product_model_id int, name string")
    rows = {r.product_id: r for r in star.dim_product(product, category, model, AT).collect()}
    assert (rows[100].product_category_id, rows[100].product_category, rows[100].product_model) == (3, "Parts", "M1")
    assert (rows[101].product_category_id, rows[101].product_category, rows[101].product_model_id) == (None, None, None)


def test_fact_and_summaries_round_once(spark, star_inputs):
    customer, bridge, address, header, detail = star_inputs
    fact = star.fact_sales(detail, header, AT)
    nets = {r.sales_order_detail_id: r.net_sales_amount for r in fact.collect()}
    assert nets == {1: Decimal("180"), 2: Decimal("1.005"), 3: Decimal("-5")}
    dim_c = star.dim_customer(customer, bridge, address, AT)
    cs = {r.customer_id: r for r in summaries.customer_sales_summary(fact, dim_c).collect()}
    assert (cs[1].total_orders, cs[1].total_units_purchased, str(cs[1].total_sales), str(cs[1].average_line_value)) == (
        1, 3, "181.01", "90.50")
    assert cs[3].first_name is None and str(cs[3].total_sales) == "-5.00"
    monthly = [tuple(r) for r in summaries.monthly_sales_summary(fact).collect()]
    assert monthly == [(2020, 12, 1, 1, 3, Decimal("181.01")), (2021, 1, 1, 1, 1, Decimal("-5.00"))]


def test_dim_date_weeks_and_weekends(spark, star_inputs):
    header = star_inputs[3]
    rows = {r.full_date: r for r in star.dim_date(header).collect()}
    assert len(rows) == 5
    assert rows[dt.date(2021, 1, 3)].week_of_year == 53 and rows[dt.date(2021, 1, 3)].year == 2021
    assert rows[dt.date(2021, 1, 4)].week_of_year == 1
    assert [d.day for d, r in sorted(rows.items()) if r.is_weekend] == [2, 3]
    assert rows[dt.date(2021, 1, 4)].day_name == "Monday" and rows[dt.date(2020, 12, 31)].month_name == "December"
    assert rows[dt.date(2021, 1, 4)].date_key == 20210104


def test_dim_date_is_empty_without_orders(spark, star_inputs):
    assert star.dim_date(star_inputs[3].limit(0)).count() == 0


def test_slice_sales_matches_exactly(spark, star_inputs):
    customer, bridge, address, header, detail = star_inputs
    fact = star.fact_sales(detail, header, AT)
    dim_c = star.dim_customer(customer, bridge, address, AT)
    products = spark.createDataFrame([(100, "Road Frames"), (101, None)], "product_id bigint, product_category string")
    out = summaries.slice_sales(fact, dim_c, products, ["Ms."], ["Road Frames"])
    assert [r.sales_order_detail_id for r in out.collect()] == [1]
    assert out.columns == fact.columns
    assert summaries.slice_sales(fact, dim_c, products, ["ms."], []).count() == 0
    assert summaries.slice_sales(fact, dim_c, products, [], []).count() == fact.count()


def test_gender_slice_follows_the_latest_profile(spark):
    # Made-up profiles: 2 changed from F to none, 3 to F, 4 is in lower case, 6 has copies.
    profiles = [(1, " F ", 1), (2, "F", 1), (2, None, 2), (3, "M", 1), (3, "F", 2), (4, "f", 1), (5, "M", 1), (6, "F", 1), (6, "F", 1)]
    profiles = spark.createDataFrame(profiles, "CustomerID long, Gender string, ModifiedDate int")
    fact = spark.createDataFrame([(c, c) for c in (1, 1, 2, 3, 4, 5, 6, 7, None)], "line long, customer_id long")
    got = summaries.slice_sales_by_gender(fact, profiles, ["F"])
    assert sorted(r.customer_id for r in got.collect()) == [1, 1, 3, 6]
    assert got.columns == fact.columns and summaries.slice_sales_by_gender(fact, profiles, []).count() == 9


def test_summary_plans_have_no_python_or_cartesian_steps(spark, star_inputs):
    customer, bridge, address, header, detail = star_inputs
    fact = star.fact_sales(detail, header, AT)
    dim_c = star.dim_customer(customer, bridge, address, AT)
    for df in (summaries.customer_sales_summary(fact, dim_c), summaries.monthly_sales_summary(fact),
               summaries.sales_overview_kpis(fact, dim_c, dim_c.select(F.col("customer_id").alias("product_id"),
                                                                        F.col("title").alias("product_category")))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rule_kind_filters(spark):
    df = spark.createDataFrame([(1, 0), (None, 1), (2, -1), (3, None)], "a int, b int")
    assert quality.require_not_null(df, ["a"]).count() == 3
    assert quality.require_null_or_non_negative(df, ["b"]).count() == 3
    assert quality.require_non_negative(df, ["b"]).count() == 2
    assert quality.require_positive(df, ["b"]).count() == 1


def test_row_count_report(spark):
    df = spark.range(10)
    r = quality.row_count_report(df, df.where("id < 4"), "SalesLT", "T").first()
    assert (r.source_rows, r.kept_rows, r.removed_rows) == (10, 4, 6)


def test_grouped_measures_and_distinct_counts(spark):
    df = spark.createDataFrame([("a", 1, Decimal("1.005")), ("a", 1, Decimal("1")), ("b", None, Decimal("2"))],
                               "k string, o int, v decimal(19,4)")
    got = {r.k: (r.total, r.top) for r in summaries.grouped_measures(
        df, ["k"], {"total": ("sum", "v"), "top": ("max", "o")}, rounded=["total"]).collect()}
    assert got == {"a": (Decimal("2.01"), 1), "b": (Decimal("2.00"), None)}
    counts = {r.k: r.n for r in summaries.grouped_count_distinct(df, ["k"], {"n": "o"}).collect()}
    assert counts == {"a": 1, "b": 0}


def test_project_columns(spark):
    df = spark.createDataFrame([(1, "x")], "AddressLine1 int, name string")
    out = clean.project_columns(df, [("name", "product_name"), ("AddressLine1", "address_line_1")])
    assert out.columns == ["product_name", "address_line_1"]


def test_spelling_variants(spark):
    # made-up city spellings differing in case and white space
    df = spark.createDataFrame([("New  York",), ("new york",), ("NEW YORK ",), ("Oslo",), (None,)], "City string")
    assert [tuple(r) for r in quality.spelling_variants(df, ["City"]).collect()] == [("City", "new york", 3, 3)]
