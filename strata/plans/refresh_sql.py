"""Reference SQL (DuckDB dialect) for the source catalog and raw reads."""

LIST_SOURCE_TABLES_SQL = """
SELECT s.name AS schema_name, t.name AS table_name
FROM catalog_tables t JOIN catalog_schemas s ON t.schema_id = s.schema_id
"""

LIST_SCHEMA_TABLES_SQL = """
SELECT s.name AS SchemaName, t.name AS TableName
FROM catalog_tables t JOIN catalog_schemas s ON t.schema_id = s.schema_id
WHERE s.name = 'SalesLT'
"""

PARALLEL_SOURCE_READ_SQL = "SELECT * FROM sales_order_detail"

LAND_BRONZE_TABLE_SQL = "SELECT * REPLACE (CAST(Status AS INTEGER) AS Status) FROM sales_order_header"

# Report of copying every catalogued table of an extract source to Bronze.
INGEST_ALL_TABLES_SQL = """
WITH present AS (
  SELECT 'SalesLT' AS s, 'Customer' AS t, count(*) AS n FROM sales_customer
  UNION ALL SELECT 'SalesLT', 'Address', count(*) FROM sales_address
  UNION ALL SELECT 'SalesLT', 'CustomerAddress', count(*) FROM sales_customer_address
  UNION ALL SELECT 'SalesLT', 'Product', count(*) FROM sales_product
  UNION ALL SELECT 'SalesLT', 'ProductCategory', count(*) FROM sales_product_category
  UNION ALL SELECT 'SalesLT', 'ProductModel', count(*) FROM sales_product_model
  UNION ALL SELECT 'SalesLT', 'SalesOrderHeader', count(*) FROM sales_order_header
  UNION ALL SELECT 'SalesLT', 'SalesOrderDetail', count(*) FROM sales_order_detail
  UNION ALL SELECT 'dbo', 'ErrorLog', count(*) FROM error_log
)
SELECT s.name AS schema_name, t.name AS table_name, CAST(p.n AS BIGINT) AS rows_copied, p.n IS NOT NULL AS landed
FROM catalog_tables t JOIN catalog_schemas s ON t.schema_id = s.schema_id
LEFT JOIN present p ON p.s = s.name AND p.t = t.name
"""
