"""Every query with reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from strata.plans import dashboard, dashboard_sql, gold, gold_sql, refresh, refresh_sql, silver, silver_sql
from strata.plans import standardise, standardise_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same

LINEAGE = ("_processed_at", "_source_schema", "_source_table", "_source_layer")

CASES = {
    "silver_customer": (silver.silver_customer, silver_sql.SILVER_ROWS_SQL["Customer"], LINEAGE),
    "silver_address": (silver.silver_address, silver_sql.SILVER_ROWS_SQL["Address"], LINEAGE),
    "silver_customer_address": (silver.silver_customer_address, silver_sql.SILVER_ROWS_SQL["CustomerAddress"], LINEAGE),
    "silver_product": (silver.silver_product, silver_sql.SILVER_ROWS_SQL["Product"], LINEAGE),
    "silver_product_category": (silver.silver_product_category, silver_sql.SILVER_ROWS_SQL["ProductCategory"], LINEAGE),
    "silver_product_model": (silver.silver_product_model, silver_sql.SILVER_ROWS_SQL["ProductModel"], LINEAGE),
    "silver_order_header": (silver.silver_order_header, silver_sql.SILVER_ROWS_SQL["SalesOrderHeader"], LINEAGE),
    "silver_order_detail": (silver.silver_order_detail, silver_sql.SILVER_ROWS_SQL["SalesOrderDetail"], LINEAGE),
    "silver_error_log": (silver.silver_error_log, silver_sql.SILVER_ROWS_SQL["ErrorLog"], LINEAGE),
    "silver_reject_report": (silver.silver_reject_report, silver_sql.SILVER_REJECT_REPORT_SQL, ()),
    "address_country_variants": (silver.address_country_variants, silver_sql.ADDRESS_COUNTRY_VARIANTS_SQL, ()),
    "duplicate_key_report": (silver.duplicate_key_report, silver_sql.DUPLICATE_KEY_REPORT_SQL, ()),
    "dim_customer": (gold.dim_customer, gold_sql.DIM_CUSTOMER_SQL, ("gold_processed_at",)),
    "dim_product": (gold.dim_product, gold_sql.DIM_PRODUCT_SQL, ("gold_processed_at",)),
    "dim_date": (gold.dim_date, gold_sql.DIM_DATE_SQL, ()),
    "fact_sales": (gold.fact_sales, gold_sql.FACT_SALES_SQL, ("gold_processed_at",)),
    "fact_orders": (gold.fact_orders, gold_sql.FACT_ORDERS_SQL, ("gold_processed_at",)),
    "dim_seller": (gold.dim_seller, gold_sql.DIM_SELLER_SQL, ("gold_processed_at",)),
    "customer_sales_summary": (gold.customer_sales_summary, gold_sql.CUSTOMER_SALES_SUMMARY_SQL, ()),
    "product_sales_summary": (gold.product_sales_summary, gold_sql.PRODUCT_SALES_SUMMARY_SQL, ()),
    "monthly_sales_summary": (gold.monthly_sales_summary, gold_sql.MONTHLY_SALES_SUMMARY_SQL, ()),
    "join_customer_addresses": (gold.join_customer_addresses, gold_sql.JOIN_CUSTOMER_ADDRESSES_SQL, ()),
    "one_address_per_customer": (gold.one_address_per_customer, gold_sql.ONE_ADDRESS_PER_CUSTOMER_SQL, ()),
    "join_product_lookups": (gold.join_product_lookups, gold_sql.JOIN_PRODUCT_LOOKUPS_SQL, ()),
    "join_order_lines": (gold.join_order_lines, gold_sql.JOIN_ORDER_LINES_SQL, ()),
    "line_sales_amounts": (gold.line_sales_amounts, gold_sql.LINE_SALES_AMOUNTS_SQL, ()),
    "order_period_keys": (gold.order_period_keys, gold_sql.ORDER_PERIOD_KEYS_SQL, ()),
    "order_date_bounds": (gold.order_date_bounds, gold_sql.ORDER_DATE_BOUNDS_SQL, ()),
    "kpi_total_sales": (dashboard.kpi_total_sales, dashboard_sql.KPI_TOTAL_SALES_SQL, ()),
    "kpi_product_count": (dashboard.kpi_product_count, dashboard_sql.KPI_PRODUCT_COUNT_SQL, ()),
    "customer_distribution": (dashboard.customer_distribution, dashboard_sql.CUSTOMER_DISTRIBUTION_SQL, ()),
    "category_breakdown": (dashboard.category_breakdown, dashboard_sql.CATEGORY_BREAKDOWN_SQL, ()),
    "sales_by_category_month": (dashboard.sales_by_category_month, dashboard_sql.SALES_BY_CATEGORY_MONTH_SQL, ()),
    "slice_sales": (dashboard.slice_sales, dashboard_sql.SLICE_SALES_SQL, ("gold_processed_at",)),
    "dashboard_cube": (dashboard.dashboard_cube, dashboard_sql.DASHBOARD_CUBE_SQL, ()),
    "sales_overview_kpis": (dashboard.sales_overview_kpis, dashboard_sql.SALES_OVERVIEW_KPIS_SQL, ()),
    "product_price_drift": (dashboard.product_price_drift, dashboard_sql.PRODUCT_PRICE_DRIFT_SQL, ()),
    "customer_cohorts": (dashboard.customer_cohorts, dashboard_sql.CUSTOMER_COHORTS_SQL, ()),
    "order_status_summary": (dashboard.order_status_summary, dashboard_sql.ORDER_STATUS_SUMMARY_SQL, ()),
    "orders_without_lines": (dashboard.orders_without_lines, dashboard_sql.ORDERS_WITHOUT_LINES_SQL, ()),
    "order_total_reconciliation": (dashboard.order_total_reconciliation, dashboard_sql.ORDER_TOTAL_RECONCILIATION_SQL, ()),
    "fact_orphan_keys": (dashboard.fact_orphan_keys, dashboard_sql.FACT_ORPHAN_KEYS_SQL, ()),
    "trim_strings": (standardise.trim_strings, standardise_sql.TRIM_STRINGS_SQL, ()),
    "parse_date_columns": (standardise.parse_date_columns, standardise_sql.PARSE_DATE_COLUMNS_SQL, ()),
    "trim_postal_code": (standardise.trim_postal_code, standardise_sql.TRIM_POSTAL_CODE_SQL, ()),
    "snake_case_columns": (standardise.snake_case_columns, standardise_sql.SNAKE_CASE_COLUMNS_SQL, ()),
    "dedup_by_key": (standardise.dedup_by_key, standardise_sql.DEDUP_BY_KEY_SQL, ()),
    "dedup_rows": (standardise.dedup_rows, standardise_sql.DEDUP_ROWS_SQL, ()),
    "validate_customer": (standardise.validate_customer, standardise_sql.VALIDATE_CUSTOMER_SQL, ()),
    "validate_product": (standardise.validate_product, standardise_sql.VALIDATE_PRODUCT_SQL, ()),
    "validate_address": (standardise.validate_address, standardise_sql.VALIDATE_ADDRESS_SQL, ()),
    "validate_order_header": (standardise.validate_order_header, standardise_sql.VALIDATE_ORDER_HEADER_SQL, ()),
    "validate_order_detail": (standardise.validate_order_detail, standardise_sql.VALIDATE_ORDER_DETAIL_SQL, ()),
    "validate_product_category": (standardise.validate_product_category, standardise_sql.VALIDATE_PRODUCT_CATEGORY_SQL, ()),
    "validate_product_model": (standardise.validate_product_model, standardise_sql.VALIDATE_PRODUCT_MODEL_SQL, ()),
    "list_source_tables": (refresh.list_source_tables, refresh_sql.LIST_SOURCE_TABLES_SQL, ()),
    "list_schema_tables": (refresh.list_schema_tables, refresh_sql.LIST_SCHEMA_TABLES_SQL, ()),
    "parallel_source_read": (refresh.parallel_source_read, refresh_sql.PARALLEL_SOURCE_READ_SQL, ()),
    "land_bronze_table": (refresh.land_bronze_table, refresh_sql.LAND_BRONZE_TABLE_SQL, ()),
    "bronze_to_silver": (silver.bronze_to_silver_query, silver_sql.BRONZE_TO_SILVER_SQL, ()),
    "silver_to_gold": (gold.silver_to_gold_query, gold_sql.SILVER_TO_GOLD_SQL, ()),
    "publish_gold_views": (refresh.publish_gold_views, gold_sql.GOLD_VIEWS_SQL, ()),
    "full_refresh": (refresh.full_refresh_query, gold_sql.GOLD_VIEWS_SQL, ()),
    "ingest_all_tables": (refresh.ingest_all_tables_query, refresh_sql.INGEST_ALL_TABLES_SQL, ()),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql, drop = CASES[name]
    data = sf_dir(folder)
    assert_same(query(spark, data), data, sql, drop)
