"""Reference SQL (DuckDB dialect) for the dashboard measures and audits."""

from strata.plans.gold_sql import STAR_CTES
from strata.plans.silver_sql import SILVER_CTES

KPI_TOTAL_SALES_SQL = "WITH " + STAR_CTES + """
SELECT CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS total_sales FROM fact_sales
"""

KPI_PRODUCT_COUNT_SQL = "WITH " + STAR_CTES + """
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS product_count FROM dim_product
"""

CUSTOMER_DISTRIBUTION_SQL = "WITH " + STAR_CTES + """
SELECT title, CAST(count(*) AS BIGINT) AS customer_count FROM dim_customer GROUP BY title
"""

CATEGORY_BREAKDOWN_SQL = "WITH " + STAR_CTES + """
SELECT p.product_category, CAST(count(DISTINCT f.product_id) AS BIGINT) AS product_count,
       CAST(round(sum(f.net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category
"""

SALES_BY_CATEGORY_MONTH_SQL = "WITH " + STAR_CTES + """
SELECT p.product_category, f.order_year, f.order_month, CAST(sum(f.order_qty) AS BIGINT) AS units_sold,
       CAST(round(sum(f.net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category, f.order_year, f.order_month
"""

SLICE_SALES_SQL = "WITH " + STAR_CTES + """
SELECT f.* FROM fact_sales f
WHERE f.customer_id IN (SELECT customer_id FROM dim_customer WHERE title IN ('Ms.'))
  AND f.product_id IN (SELECT product_id FROM dim_product WHERE product_category IN ('Road Frames'))
"""

SALES_OVERVIEW_KPIS_SQL = "WITH " + STAR_CTES + """
SELECT (SELECT CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) FROM fact_sales) AS total_sales,
       (SELECT CAST(count(DISTINCT product_id) AS BIGINT) FROM dim_product) AS product_count,
       (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM dim_customer) AS customer_count,
       (SELECT CAST(count(DISTINCT product_category) AS BIGINT) FROM dim_product) AS category_count
"""

ORDERS_WITHOUT_LINES_SQL = "WITH " + SILVER_CTES + """
SELECT SalesOrderID AS sales_order_id, CustomerID AS customer_id, OrderDate AS order_date, TotalDue AS total_due
FROM s_order_header h
WHERE NOT EXISTS (SELECT 1 FROM s_order_detail d WHERE d.SalesOrderID = h.SalesOrderID)
"""

ORDER_TOTAL_RECONCILIATION_SQL = "WITH " + SILVER_CTES + """,
lines AS (
  SELECT SalesOrderID,
         CAST(round(sum(CAST(OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS line_net_total
  FROM s_order_detail GROUP BY SalesOrderID
)
SELECT h.SalesOrderID AS sales_order_id, h.SubTotal AS sub_total, l.line_net_total,
       CAST(h.SubTotal - l.line_net_total AS DECIMAL(38,4)) AS difference
FROM s_order_header h JOIN lines l ON h.SalesOrderID = l.SalesOrderID
WHERE h.SubTotal IS DISTINCT FROM l.line_net_total
"""

FACT_ORPHAN_KEYS_SQL = "WITH " + STAR_CTES + """
SELECT 'customer_missing' AS check_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer)) AS BIGINT) AS line_count
FROM fact_sales
UNION ALL
SELECT 'product_missing',
       CAST(count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_product)) AS BIGINT)
FROM fact_sales
UNION ALL
SELECT 'date_missing',
       CAST(count(*) FILTER (WHERE order_date_key NOT IN (SELECT date_key FROM dim_date)) AS BIGINT)
FROM fact_sales
"""

ORDER_STATUS_SUMMARY_SQL = "WITH " + SILVER_CTES + """
SELECT CAST(year(OrderDate) AS INTEGER) AS order_year, CAST(month(OrderDate) AS INTEGER) AS order_month,
       Status AS status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(round(sum(TotalDue), 2) AS DECIMAL(38,2)) AS total_due
FROM s_order_header GROUP BY ALL
"""

CUSTOMER_COHORTS_SQL = "WITH " + STAR_CTES + """,
per_month AS (
  SELECT customer_id, order_year, order_month, count(DISTINCT sales_order_id) AS orders, sum(net_sales_amount) AS net
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY ALL
),
first_month AS (
  SELECT customer_id, arg_min(order_year, order_year * 100 + order_month) AS cohort_year,
         arg_min(order_month, order_year * 100 + order_month) AS cohort_month
  FROM per_month GROUP BY customer_id
)
SELECT f.cohort_year, f.cohort_month, m.order_year, m.order_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(m.orders) AS BIGINT) AS orders, CAST(round(sum(m.net), 2) AS DECIMAL(38,2)) AS net_sales
FROM per_month m JOIN first_month f ON m.customer_id = f.customer_id
GROUP BY ALL
"""

PRODUCT_PRICE_DRIFT_SQL = "WITH " + STAR_CTES + """
SELECT f.product_id, f.order_year, f.order_month, p.list_price, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE f.unit_price <> p.list_price) AS BIGINT) AS off_list_lines,
       min(f.unit_price) AS min_unit_price, max(f.unit_price) AS max_unit_price
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE p.list_price IS NOT NULL
GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = "WITH " + STAR_CTES + """,
genders AS (
  SELECT CustomerID, trim(arg_max(struct_pack(g := Gender), ModifiedDate).g, ' ') AS gender
  FROM customer_profiles GROUP BY CustomerID
),
sold AS (
  SELECT f.*, c.title, g.gender, p.product_category
  FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN genders g ON f.customer_id = g.CustomerID LEFT JOIN dim_product p ON f.product_id = p.product_id
)
SELECT title, gender, product_category, grouping(title) = 1 AS all_titles, grouping(gender) = 1 AS all_genders,
       grouping(product_category) = 1 AS all_categories,
       CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
FROM sold GROUP BY CUBE (title, gender, product_category)
"""
