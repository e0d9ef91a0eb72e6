"""Reference SQL (DuckDB dialect) for the star schema and its summaries.

Built on the Silver common table expressions; run times are left out, since
they differ between engines by nature.
"""

from strata.plans.silver_sql import SILVER_CTES

STAR_CTES = SILVER_CTES + r""",
chosen_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.CustomerID AS customer_id, a.*,
           row_number() OVER (PARTITION BY b.CustomerID ORDER BY a.AddressID) AS rn
    FROM s_customer_address b JOIN s_address a ON b.AddressID = a.AddressID)
  WHERE rn = 1
),
dim_customer AS (
  SELECT c.CustomerID AS customer_id, c.Title AS title, c.FirstName AS first_name,
         c.MiddleName AS middle_name, c.LastName AS last_name, c.CompanyName AS company_name,
         c.EmailAddress AS email_address, c.Phone AS phone, x.AddressLine1 AS address_line_1,
         x.AddressLine2 AS address_line_2, x.City AS city, x.StateProvince AS state_province,
         x.CountryRegion AS country_region, x.PostalCode AS postal_code
  FROM s_customer c LEFT JOIN chosen_address x ON c.CustomerID = x.customer_id
),
dim_product AS (
  SELECT p.ProductID AS product_id, p.Name AS product_name, p.ProductNumber AS product_number,
         p.Color AS color, p.StandardCost AS standard_cost, p.ListPrice AS list_price, p.Size AS size,
         p.Weight AS weight, pc.ProductCategoryID AS product_category_id, pc.Name AS product_category,
         pm.ProductModelID AS product_model_id, pm.Name AS product_model
  FROM s_product p
  LEFT JOIN s_product_category pc ON p.ProductCategoryID = pc.ProductCategoryID
  LEFT JOIN s_product_model pm ON p.ProductModelID = pm.ProductModelID
),
dim_date AS (
  SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
         strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT unnest(generate_series(CAST(min(OrderDate) AS DATE), CAST(max(OrderDate) AS DATE), INTERVAL 1 DAY)) AS d
        FROM s_order_header)
),
fact_sales AS (
  SELECT d.SalesOrderDetailID AS sales_order_detail_id, d.SalesOrderID AS sales_order_id,
         h.CustomerID AS customer_id, d.ProductID AS product_id, h.OrderDate AS order_date,
         h.DueDate AS due_date, h.ShipDate AS ship_date, h.Status AS status, d.OrderQty AS order_qty,
         d.UnitPrice AS unit_price, d.UnitPriceDiscount AS unit_price_discount, h.SubTotal AS sub_total,
         h.TaxAmt AS tax_amt, h.Freight AS freight, h.TotalDue AS total_due,
         CAST(d.OrderQty * d.UnitPrice AS DECIMAL(25,4)) AS gross_sales_amount,
         CAST(d.OrderQty * d.UnitPrice * d.UnitPriceDiscount AS DECIMAL(38,6)) AS discount_amount,
         CAST(d.OrderQty * d.UnitPrice * (1 - d.UnitPriceDiscount) AS DECIMAL(38,6)) AS net_sales_amount,
         CAST(year(h.OrderDate) AS INTEGER) AS order_year, CAST(month(h.OrderDate) AS INTEGER) AS order_month,
         CAST(quarter(h.OrderDate) AS INTEGER) AS order_quarter,
         CAST(strftime(h.OrderDate, '%Y%m%d') AS INTEGER) AS order_date_key
  FROM s_order_detail d JOIN s_order_header h ON d.SalesOrderID = h.SalesOrderID
)
"""

DIM_CUSTOMER_SQL = "WITH " + STAR_CTES + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = "WITH " + STAR_CTES + "SELECT * FROM dim_product"
DIM_DATE_SQL = "WITH " + STAR_CTES + "SELECT * FROM dim_date"
FACT_SALES_SQL = "WITH " + STAR_CTES + "SELECT * FROM fact_sales"

CUSTOMER_SALES_SUMMARY_SQL = "WITH " + STAR_CTES + """,
totals AS (
  SELECT customer_id, count(DISTINCT sales_order_id) AS total_orders,
         CAST(sum(order_qty) AS BIGINT) AS total_units_purchased,
         CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS total_sales,
         CAST(sum(net_sales_amount) * 1000000 AS HUGEINT) AS net_micros,
         count(net_sales_amount) AS lines,
         max(order_date) AS last_order_date
  FROM fact_sales GROUP BY customer_id
),
averaged AS (
  -- mean per line rounded half-up to cents in exact integer arithmetic
  SELECT *, CAST(CAST(sign(net_micros) * ((2 * abs(net_micros) + lines * 10000) // (2 * lines * 10000)) AS DECIMAL(36,0))
                 * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS average_line_value
  FROM totals
)
SELECT t.customer_id, c.first_name, c.last_name, c.company_name, c.city, c.country_region,
       CAST(t.total_orders AS BIGINT) AS total_orders, t.total_units_purchased, t.total_sales,
       t.average_line_value, t.last_order_date
FROM averaged t LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
"""

PRODUCT_SALES_SUMMARY_SQL = "WITH " + STAR_CTES + """
SELECT f.product_id, p.product_name, p.product_category,
       CAST(sum(f.order_qty) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT f.sales_order_id) AS BIGINT) AS order_count,
       CAST(round(sum(f.gross_sales_amount), 2) AS DECIMAL(38,2)) AS gross_sales,
       CAST(round(sum(f.discount_amount), 2) AS DECIMAL(38,2)) AS discount_amount,
       CAST(round(sum(f.net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_name, p.product_category
"""

MONTHLY_SALES_SUMMARY_SQL = "WITH " + STAR_CTES + """
SELECT order_year, order_month,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(order_qty) AS BIGINT) AS units_sold,
       CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales GROUP BY order_year, order_month ORDER BY order_year, order_month
"""

JOIN_CUSTOMER_ADDRESSES_SQL = "WITH " + SILVER_CTES + """
SELECT c.CustomerID AS customer_id, b.AddressID AS bridge_address_id, b.AddressType AS address_type,
       a.AddressID AS address_id, a.City AS city, a.StateProvince AS state_province,
       a.CountryRegion AS country_region, a.PostalCode AS postal_code
FROM s_customer c
LEFT JOIN s_customer_address b ON c.CustomerID = b.CustomerID
LEFT JOIN s_address a ON b.AddressID = a.AddressID
"""

ONE_ADDRESS_PER_CUSTOMER_SQL = "WITH " + STAR_CTES + """
SELECT c.CustomerID AS customer_id, x.AddressID AS address_id, x.City AS city, x.CountryRegion AS country_region
FROM s_customer c LEFT JOIN chosen_address x ON c.CustomerID = x.customer_id
"""

JOIN_PRODUCT_LOOKUPS_SQL = "WITH " + STAR_CTES + """
SELECT product_id, product_category_id, product_category AS category_name, product_model_id,
       product_model AS model_name
FROM dim_product
"""

JOIN_ORDER_LINES_SQL = "WITH " + STAR_CTES + """
SELECT sales_order_id, sales_order_detail_id, customer_id, order_date, product_id, order_qty FROM fact_sales
"""

LINE_SALES_AMOUNTS_SQL = "WITH " + SILVER_CTES + """
SELECT SalesOrderID AS sales_order_id, SalesOrderDetailID AS sales_order_detail_id,
       CAST(OrderQty * UnitPrice AS DECIMAL(25,4)) AS gross_sales_amount,
       CAST(OrderQty * UnitPrice * UnitPriceDiscount AS DECIMAL(38,6)) AS discount_amount,
       CAST(OrderQty * UnitPrice * (1 - UnitPriceDiscount) AS DECIMAL(38,6)) AS net_sales_amount
FROM s_order_detail
"""

ORDER_PERIOD_KEYS_SQL = "WITH " + SILVER_CTES + """
SELECT SalesOrderID AS sales_order_id, CAST(year(OrderDate) AS INTEGER) AS order_year,
       CAST(month(OrderDate) AS INTEGER) AS order_month, CAST(quarter(OrderDate) AS INTEGER) AS order_quarter,
       CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) AS order_date_key
FROM s_order_header
"""

ORDER_DATE_BOUNDS_SQL = "WITH " + SILVER_CTES + """
SELECT min(OrderDate) AS min_date, max(OrderDate) AS max_date FROM s_order_header
"""

FACT_ORDERS_SQL = "WITH " + SILVER_CTES + """
SELECT SalesOrderID AS sales_order_id, CustomerID AS customer_id, OrderDate AS order_date,
       DueDate AS due_date, ShipDate AS ship_date, Status AS status, SubTotal AS sub_total,
       TaxAmt AS tax_amt, Freight AS freight, TotalDue AS total_due,
       CAST(year(OrderDate) AS INTEGER) AS order_year, CAST(month(OrderDate) AS INTEGER) AS order_month,
       CAST(quarter(OrderDate) AS INTEGER) AS order_quarter,
       CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) AS order_date_key
FROM s_order_header
"""

DIM_SELLER_SQL = """
SELECT CAST(s_suppkey AS BIGINT) AS seller_id, trim(s_name, ' ') AS seller_name,
       CAST(s_nationkey AS INTEGER) AS nation_id, CAST(s_acctbal AS DOUBLE) AS account_balance
FROM (SELECT *, row_number() OVER (PARTITION BY s_suppkey ORDER BY s_name, s_acctbal) AS rn
      FROM supplier WHERE s_suppkey IS NOT NULL)
WHERE rn = 1
"""

GOLD_ROW_COUNTS_CTE = """,
gold_counts AS (
  SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS n
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
  UNION ALL SELECT 'customer_sales_summary', (SELECT count(*) FROM (SELECT customer_id FROM fact_sales GROUP BY customer_id))
  UNION ALL SELECT 'product_sales_summary', (SELECT count(*) FROM (SELECT product_id FROM fact_sales GROUP BY product_id))
  UNION ALL SELECT 'monthly_sales_summary', (SELECT count(*) FROM (SELECT order_year, order_month FROM fact_sales GROUP BY ALL))
)
"""

# Report of the Gold job: rows written per Gold table.
SILVER_TO_GOLD_SQL = "WITH " + STAR_CTES + GOLD_ROW_COUNTS_CTE + """
SELECT table_name, CAST(n AS BIGINT) AS rows_written FROM gold_counts
"""

# Rows each published Gold view shows.
GOLD_VIEWS_SQL = "WITH " + STAR_CTES + GOLD_ROW_COUNTS_CTE + """
SELECT table_name AS view_name, CAST(n AS BIGINT) AS row_count FROM gold_counts
"""
