"""Reference SQL (DuckDB dialect) for the questions in ``insights``.

The forecast has none: only its error is bounded.
"""

from strata.plans.gold_sql import STAR_CTES
from strata.plans.silver_sql import SILVER_CTES

MATCH_DUPLICATE_CUSTOMERS_SQL = "WITH RECURSIVE " + SILVER_CTES + r""",
plain AS (
  SELECT CustomerID AS id, upper(regexp_replace(FirstName, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS f,
         upper(regexp_replace(LastName, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS l,
         upper(regexp_replace(EmailAddress, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS e,
         upper(regexp_replace(Phone, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS p
  FROM s_customer
),
linked AS (
  SELECT a.id AS a, b.id AS b FROM plain a JOIN plain b
  ON a.f = b.f AND a.l = b.l AND a.f <> '' AND a.l <> '' AND ((a.e = b.e AND a.e <> '') OR (a.p = b.p AND a.p <> ''))
),
reached AS (
  SELECT id AS a, id AS b FROM plain
  UNION
  SELECT r.a, k.b FROM reached r JOIN linked k ON r.b = k.a
)
SELECT a AS customer_id, min(b) AS person_id, CAST(count(*) AS BIGINT) AS record_count FROM reached GROUP BY a
"""

HISTORY_CTES = r"""
product_versions AS (
  SELECT *, lead(ModifiedDate) OVER (PARTITION BY ProductID ORDER BY ModifiedDate) AS valid_to
  FROM (SELECT DISTINCT ON (ProductID, ModifiedDate) ProductID, trim(Name, ' ') AS Name, trim(ProductNumber, ' ') AS ProductNumber,
               StandardCost, ListPrice, ModifiedDate
        FROM sales_product WHERE ProductID IS NOT NULL ORDER BY ProductID, ModifiedDate, rowguid)
),
dim_product_history AS (
  SELECT ProductID AS product_id, Name AS product_name, ProductNumber AS product_number, StandardCost AS standard_cost,
         ListPrice AS list_price, ModifiedDate AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM product_versions
  WHERE Name IS NOT NULL AND (ListPrice IS NULL OR ListPrice >= 0) AND (StandardCost IS NULL OR StandardCost >= 0)
)
"""

DIM_PRODUCT_HISTORY_SQL = "WITH " + HISTORY_CTES + "SELECT * FROM dim_product_history"

# Month by month, the rows known at its report are cleaned and summed as if they were all there is.
MONTHLY_SALES_RESTATEMENT_SQL = r"""
WITH moments AS (
  SELECT y, m, make_timestamp(y + m // 12, m % 12 + 1, 5, 0, 0, 0) AS as_of, true AS first
  FROM (SELECT DISTINCT year(OrderDate) AS y, month(OrderDate) AS m FROM sales_order_header WHERE OrderDate IS NOT NULL)
  UNION ALL
  SELECT DISTINCT year(OrderDate), month(OrderDate), TIMESTAMP '9999-01-01', false FROM sales_order_header WHERE OrderDate IS NOT NULL
),
headers AS (
  SELECT y, m, first, h.* FROM moments JOIN sales_order_header h ON h.ModifiedDate < as_of AND h.SalesOrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY y, m, first, SalesOrderID ORDER BY ModifiedDate DESC, rowguid) = 1
),
valid_headers AS (
  SELECT y, m, first, SalesOrderID FROM headers
  WHERE year(OrderDate) = y AND month(OrderDate) = m AND TotalDue >= 0 AND SubTotal >= 0 AND TaxAmt >= 0 AND Freight >= 0
),
lines AS (
  SELECT y, m, first, d.* FROM moments JOIN sales_order_detail d
    ON d.ModifiedDate < as_of AND d.SalesOrderID IS NOT NULL AND d.SalesOrderDetailID IS NOT NULL
  WHERE (y, m, first, d.SalesOrderID) IN (SELECT (y, m, first, SalesOrderID) FROM valid_headers)
  QUALIFY row_number() OVER (PARTITION BY y, m, first, SalesOrderID, SalesOrderDetailID ORDER BY ModifiedDate DESC, rowguid) = 1
),
totals AS (
  SELECT y, m,
         CAST(round(coalesce(sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) FILTER (WHERE first), 0), 2) AS DECIMAL(38,2)) AS reported,
         CAST(round(coalesce(sum(OrderQty * UnitPrice * (1 - UnitPriceDiscount)) FILTER (WHERE NOT first), 0), 2) AS DECIMAL(38,2)) AS known
  FROM lines WHERE ProductID IS NOT NULL AND OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0 GROUP BY y, m
)
SELECT CAST(y AS INTEGER) AS order_year, CAST(m AS INTEGER) AS order_month, reported AS reported_net_sales, known AS current_net_sales,
       CAST(known - reported AS DECIMAL(38,2)) AS difference
FROM totals
"""

EXPLAIN_SALES_GAP_SQL = "WITH " + SILVER_CTES + r""",
latest_header AS (
  SELECT SalesOrderID, OrderDate FROM sales_order_header WHERE SalesOrderID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC, rowguid) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY ModifiedDate DESC, rowguid) AS place
  FROM sales_order_detail
),
traced AS (
  SELECT year(h.OrderDate) AS y, month(h.OrderDate) AS m,
         CASE WHEN d.SalesOrderID IS NULL OR d.SalesOrderDetailID IS NULL THEN 'invalid'
              WHEN place > 1 THEN 'replaced'
              WHEN NOT coalesce(ProductID IS NOT NULL AND OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0, false) THEN 'invalid'
              WHEN h.SalesOrderID IS NULL THEN 'order missing'
              WHEN d.SalesOrderID NOT IN (SELECT SalesOrderID FROM s_order_header) THEN 'order invalid'
              ELSE 'counted' END AS outcome,
         coalesce(OrderQty * UnitPrice * (1 - UnitPriceDiscount), 0) AS net
  FROM ranked d LEFT JOIN latest_header h ON d.SalesOrderID = h.SalesOrderID
)
SELECT CAST(y AS INTEGER) AS order_year, CAST(m AS INTEGER) AS order_month, outcome, CAST(count(*) AS BIGINT) AS line_count,
       CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS net_amount
FROM traced GROUP BY ALL
"""

PRODUCT_PROFIT_SQL = "WITH " + STAR_CTES + "," + HISTORY_CTES + r""",
costed AS (
  SELECT f.*, f.freight::DOUBLE * f.order_qty / sum(f.order_qty) OVER (PARTITION BY f.sales_order_id) AS share,
         coalesce((SELECT arg_max(struct_pack(c := standard_cost), valid_from) FROM dim_product_history h WHERE h.product_id = f.product_id AND valid_from <= f.order_date),
                  (SELECT arg_min(struct_pack(c := standard_cost), valid_from) FROM dim_product_history h WHERE h.product_id = f.product_id)).c AS unit_cost
  FROM fact_sales f
)
SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS units_sold, CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales,
       CAST(round(sum(order_qty * unit_cost), 2) AS DECIMAL(38,2)) AS product_cost, sum(share) AS freight_share,
       CAST(round(sum(net_sales_amount), 2) - round(sum(order_qty * unit_cost), 2) AS DOUBLE) - sum(share) AS profit
FROM costed GROUP BY product_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + STAR_CTES + r""",
contents AS (SELECT DISTINCT sales_order_id AS o, product_id AS p FROM fact_sales),
held AS (SELECT p, count(*) AS n FROM contents GROUP BY p),
pairs AS (SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM contents a JOIN contents b ON a.o = b.o AND a.p < b.p GROUP BY ALL)
SELECT pa AS product_id_a, pb AS product_id_b, CAST(pairs.n AS BIGINT) AS orders_together, CAST(ha.n AS BIGINT) AS orders_a,
       CAST(hb.n AS BIGINT) AS orders_b,
       pairs.n::DOUBLE * (SELECT count(DISTINCT o) FROM contents) / (ha.n::DOUBLE * hb.n) AS lift
FROM pairs JOIN held ha ON ha.p = pa JOIN held hb ON hb.p = pb
"""

CUSTOMER_VALUE_SCORES_SQL = "WITH " + STAR_CTES + r""",
totals AS (
  SELECT customer_id, max(order_date) AS last_order_date, CAST(count(DISTINCT sales_order_id) AS BIGINT) AS order_count,
         CAST(round(sum(net_sales_amount), 2) AS DECIMAL(38,2)) AS net_sales
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // (SELECT count(*) FROM totals) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // (SELECT count(*) FROM totals) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // (SELECT count(*) FROM totals) AS INTEGER) AS value_score
FROM totals
"""
