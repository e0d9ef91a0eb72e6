"""Reference SQL (DuckDB dialect) for the Silver rows, used to test the Spark plans.

Raw extracts are registered as views named after their files.  The common
table expressions give each table's Silver rows without lineage columns:
text trimmed of spaces, date text parsed, the latest row per key (ties by
rowguid), then the quality rules.
"""

SILVER_CTES = r"""
s_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT CustomerID, NameStyle, trim(Title, ' ') AS Title, trim(FirstName, ' ') AS FirstName,
                 trim(MiddleName, ' ') AS MiddleName, trim(LastName, ' ') AS LastName,
                 trim(Suffix, ' ') AS Suffix, trim(CompanyName, ' ') AS CompanyName,
                 trim(SalesPerson, ' ') AS SalesPerson, trim(EmailAddress, ' ') AS EmailAddress,
                 trim(Phone, ' ') AS Phone, trim(PasswordHash, ' ') AS PasswordHash,
                 trim(PasswordSalt, ' ') AS PasswordSalt, trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_customer))
  WHERE rn = 1 AND CustomerID IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
),
s_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY AddressID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT AddressID, trim(AddressLine1, ' ') AS AddressLine1, trim(AddressLine2, ' ') AS AddressLine2,
                 trim(City, ' ') AS City, trim(StateProvince, ' ') AS StateProvince,
                 trim(CountryRegion, ' ') AS CountryRegion, trim(PostalCode, ' ') AS PostalCode,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_address))
  WHERE rn = 1 AND AddressID IS NOT NULL AND City IS NOT NULL
),
s_customer_address AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID, AddressID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT CustomerID, AddressID, trim(AddressType, ' ') AS AddressType,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_customer_address))
  WHERE rn = 1
),
s_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT ProductID, trim(Name, ' ') AS Name, trim(ProductNumber, ' ') AS ProductNumber,
                 trim(Color, ' ') AS Color, StandardCost, ListPrice, trim(Size, ' ') AS Size, Weight,
                 ProductCategoryID, ProductModelID,
                 CASE WHEN regexp_full_match(trim(SellStartDate, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                      THEN TRY_CAST(trim(SellStartDate, ' ') AS TIMESTAMP) END AS SellStartDate,
                 CASE WHEN regexp_full_match(trim(SellEndDate, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                      THEN TRY_CAST(trim(SellEndDate, ' ') AS TIMESTAMP) END AS SellEndDate,
                 CASE WHEN regexp_full_match(trim(DiscontinuedDate, ' '), '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
                      THEN TRY_CAST(trim(DiscontinuedDate, ' ') AS TIMESTAMP) END AS DiscontinuedDate,
                 ThumbNailPhoto, trim(ThumbnailPhotoFileName, ' ') AS ThumbnailPhotoFileName,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_product))
  WHERE rn = 1 AND ProductID IS NOT NULL AND Name IS NOT NULL
    AND (ListPrice IS NULL OR ListPrice >= 0) AND (StandardCost IS NULL OR StandardCost >= 0)
),
s_product_category AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductCategoryID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT ProductCategoryID, ParentProductCategoryID, trim(Name, ' ') AS Name,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_product_category))
  WHERE rn = 1 AND ProductCategoryID IS NOT NULL AND Name IS NOT NULL
),
s_product_model AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductModelID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT ProductModelID, trim(Name, ' ') AS Name, trim(CatalogDescription, ' ') AS CatalogDescription,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_product_model))
  WHERE rn = 1 AND ProductModelID IS NOT NULL AND Name IS NOT NULL
),
s_order_header AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT SalesOrderID, RevisionNumber, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
                 trim(SalesOrderNumber, ' ') AS SalesOrderNumber,
                 trim(PurchaseOrderNumber, ' ') AS PurchaseOrderNumber,
                 trim(AccountNumber, ' ') AS AccountNumber, CustomerID, ShipToAddressID, BillToAddressID,
                 trim(ShipMethod, ' ') AS ShipMethod, trim(CreditCardApprovalCode, ' ') AS CreditCardApprovalCode,
                 SubTotal, TaxAmt, Freight, TotalDue, trim(Comment, ' ') AS Comment,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_order_header))
  WHERE rn = 1 AND SalesOrderID IS NOT NULL AND OrderDate IS NOT NULL
    AND TotalDue >= 0 AND SubTotal >= 0 AND TaxAmt >= 0 AND Freight >= 0
),
s_order_detail AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                                 ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
    FROM (SELECT SalesOrderID, SalesOrderDetailID, OrderQty, ProductID, UnitPrice, UnitPriceDiscount,
                 trim(rowguid, ' ') AS rowguid, ModifiedDate
          FROM sales_order_detail))
  WHERE rn = 1 AND SalesOrderID IS NOT NULL AND SalesOrderDetailID IS NOT NULL AND ProductID IS NOT NULL
    AND OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0
),
s_error_log AS (
  SELECT DISTINCT ErrorLogID, ErrorTime, trim(UserName, ' ') AS UserName, ErrorNumber, ErrorSeverity,
         ErrorState, trim(ErrorProcedure, ' ') AS ErrorProcedure, ErrorLine,
         trim(ErrorMessage, ' ') AS ErrorMessage
  FROM error_log
)
"""

# Silver rows of each table, lineage columns left out.
SILVER_ROWS_SQL = {
    "Customer": "WITH " + SILVER_CTES + "SELECT * FROM s_customer",
    "Address": "WITH " + SILVER_CTES + "SELECT * FROM s_address",
    "CustomerAddress": "WITH " + SILVER_CTES + "SELECT * FROM s_customer_address",
    "Product": "WITH " + SILVER_CTES + "SELECT * FROM s_product",
    "ProductCategory": "WITH " + SILVER_CTES + "SELECT * FROM s_product_category",
    "ProductModel": "WITH " + SILVER_CTES + "SELECT * FROM s_product_model",
    "SalesOrderHeader": "WITH " + SILVER_CTES + "SELECT * FROM s_order_header",
    "SalesOrderDetail": "WITH " + SILVER_CTES + "SELECT * FROM s_order_detail",
    "ErrorLog": "WITH " + SILVER_CTES + "SELECT * FROM s_error_log",
}

# Rows each Silver rule rejects among the deduplicated rows.
SILVER_REJECT_REPORT_SQL = r"""
WITH d_customer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM (SELECT CustomerID, trim(FirstName, ' ') AS FirstName, trim(LastName, ' ') AS LastName,
                              rowguid, ModifiedDate FROM sales_customer)) WHERE rn = 1),
d_product AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_product) WHERE rn = 1),
d_address AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY AddressID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_address) WHERE rn = 1),
d_header AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_order_header) WHERE rn = 1),
d_detail AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_order_detail) WHERE rn = 1),
d_category AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductCategoryID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_product_category) WHERE rn = 1),
d_model AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ProductModelID ORDER BY ModifiedDate DESC, trim(rowguid, ' ')) rn
                 FROM sales_product_model) WHERE rn = 1)
SELECT 'Customer' AS table_name, 'CustomerID not_null' AS rule, count(*) FILTER (WHERE CustomerID IS NULL) AS rejected_rows FROM d_customer
UNION ALL SELECT 'Customer', 'FirstName not_null', count(*) FILTER (WHERE FirstName IS NULL) FROM d_customer
UNION ALL SELECT 'Customer', 'LastName not_null', count(*) FILTER (WHERE LastName IS NULL) FROM d_customer
UNION ALL SELECT 'Product', 'ProductID not_null', count(*) FILTER (WHERE ProductID IS NULL) FROM d_product
UNION ALL SELECT 'Product', 'Name not_null', count(*) FILTER (WHERE Name IS NULL) FROM d_product
UNION ALL SELECT 'Product', 'ListPrice null_or_non_negative', count(*) FILTER (WHERE ListPrice < 0) FROM d_product
UNION ALL SELECT 'Product', 'StandardCost null_or_non_negative', count(*) FILTER (WHERE StandardCost < 0) FROM d_product
UNION ALL SELECT 'Address', 'AddressID not_null', count(*) FILTER (WHERE AddressID IS NULL) FROM d_address
UNION ALL SELECT 'Address', 'City not_null', count(*) FILTER (WHERE City IS NULL) FROM d_address
UNION ALL SELECT 'SalesOrderHeader', 'SalesOrderID not_null', count(*) FILTER (WHERE SalesOrderID IS NULL) FROM d_header
UNION ALL SELECT 'SalesOrderHeader', 'OrderDate not_null', count(*) FILTER (WHERE OrderDate IS NULL) FROM d_header
UNION ALL SELECT 'SalesOrderHeader', 'TotalDue non_negative', count(*) FILTER (WHERE TotalDue IS NULL OR TotalDue < 0) FROM d_header
UNION ALL SELECT 'SalesOrderHeader', 'SubTotal non_negative', count(*) FILTER (WHERE SubTotal IS NULL OR SubTotal < 0) FROM d_header
UNION ALL SELECT 'SalesOrderHeader', 'TaxAmt non_negative', count(*) FILTER (WHERE TaxAmt IS NULL OR TaxAmt < 0) FROM d_header
UNION ALL SELECT 'SalesOrderHeader', 'Freight non_negative', count(*) FILTER (WHERE Freight IS NULL OR Freight < 0) FROM d_header
UNION ALL SELECT 'SalesOrderDetail', 'SalesOrderID not_null', count(*) FILTER (WHERE SalesOrderID IS NULL) FROM d_detail
UNION ALL SELECT 'SalesOrderDetail', 'SalesOrderDetailID not_null', count(*) FILTER (WHERE SalesOrderDetailID IS NULL) FROM d_detail
UNION ALL SELECT 'SalesOrderDetail', 'ProductID not_null', count(*) FILTER (WHERE ProductID IS NULL) FROM d_detail
UNION ALL SELECT 'SalesOrderDetail', 'OrderQty positive', count(*) FILTER (WHERE OrderQty IS NULL OR OrderQty <= 0) FROM d_detail
UNION ALL SELECT 'SalesOrderDetail', 'UnitPrice non_negative', count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice < 0) FROM d_detail
UNION ALL SELECT 'SalesOrderDetail', 'UnitPriceDiscount non_negative', count(*) FILTER (WHERE UnitPriceDiscount IS NULL OR UnitPriceDiscount < 0) FROM d_detail
UNION ALL SELECT 'ProductCategory', 'ProductCategoryID not_null', count(*) FILTER (WHERE ProductCategoryID IS NULL) FROM d_category
UNION ALL SELECT 'ProductCategory', 'Name not_null', count(*) FILTER (WHERE Name IS NULL) FROM d_category
UNION ALL SELECT 'ProductModel', 'ProductModelID not_null', count(*) FILTER (WHERE ProductModelID IS NULL) FROM d_model
UNION ALL SELECT 'ProductModel', 'Name not_null', count(*) FILTER (WHERE Name IS NULL) FROM d_model
"""

# Repeated and conflicting keys of the raw keyed tables.
DUPLICATE_KEY_REPORT_SQL = """
WITH profile AS (
  SELECT 'Customer' AS table_name, count(*) AS total_rows, count(DISTINCT (CustomerID,)) AS distinct_keys,
         (SELECT count(*) FROM (SELECT CustomerID FROM sales_customer GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
         (SELECT count(*) FROM (SELECT CustomerID FROM (SELECT DISTINCT * FROM sales_customer) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys
  FROM sales_customer
  UNION ALL
  SELECT 'Address', count(*), count(DISTINCT (AddressID,)),
         (SELECT count(*) FROM (SELECT AddressID FROM sales_address GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT AddressID FROM (SELECT DISTINCT * FROM sales_address) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_address
  UNION ALL
  SELECT 'CustomerAddress', count(*), count(DISTINCT (CustomerID, AddressID)),
         (SELECT count(*) FROM (SELECT CustomerID, AddressID FROM sales_customer_address GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT CustomerID, AddressID FROM (SELECT DISTINCT * FROM sales_customer_address) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_customer_address
  UNION ALL
  SELECT 'Product', count(*), count(DISTINCT (ProductID,)),
         (SELECT count(*) FROM (SELECT ProductID FROM sales_product GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT ProductID FROM (SELECT DISTINCT * FROM sales_product) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_product
  UNION ALL
  SELECT 'ProductCategory', count(*), count(DISTINCT (ProductCategoryID,)),
         (SELECT count(*) FROM (SELECT ProductCategoryID FROM sales_product_category GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT ProductCategoryID FROM (SELECT DISTINCT * FROM sales_product_category) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_product_category
  UNION ALL
  SELECT 'ProductModel', count(*), count(DISTINCT (ProductModelID,)),
         (SELECT count(*) FROM (SELECT ProductModelID FROM sales_product_model GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT ProductModelID FROM (SELECT DISTINCT * FROM sales_product_model) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_product_model
  UNION ALL
  SELECT 'SalesOrderHeader', count(*), count(DISTINCT (SalesOrderID,)),
         (SELECT count(*) FROM (SELECT SalesOrderID FROM sales_order_header GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT SalesOrderID FROM (SELECT DISTINCT * FROM sales_order_header) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_order_header
  UNION ALL
  SELECT 'SalesOrderDetail', count(*), count(DISTINCT (SalesOrderID, SalesOrderDetailID)),
         (SELECT count(*) FROM (SELECT SalesOrderID, SalesOrderDetailID FROM sales_order_detail GROUP BY ALL HAVING count(*) > 1)),
         (SELECT count(*) FROM (SELECT SalesOrderID, SalesOrderDetailID FROM (SELECT DISTINCT * FROM sales_order_detail) GROUP BY ALL HAVING count(*) > 1))
  FROM sales_order_detail
)
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(repeated_keys AS BIGINT) AS repeated_keys, CAST(conflicting_keys AS BIGINT) AS conflicting_keys
FROM profile
"""

# Report of the Silver job: raw rows read, rows kept and removed per table.
BRONZE_TO_SILVER_SQL = "WITH " + SILVER_CTES + """,
counts AS (
  SELECT 'SalesLT' AS schema_name, 'Customer' AS table_name, (SELECT count(*) FROM sales_customer) AS source_rows, (SELECT count(*) FROM s_customer) AS kept_rows
  UNION ALL SELECT 'SalesLT', 'Address', (SELECT count(*) FROM sales_address), (SELECT count(*) FROM s_address)
  UNION ALL SELECT 'SalesLT', 'CustomerAddress', (SELECT count(*) FROM sales_customer_address), (SELECT count(*) FROM s_customer_address)
  UNION ALL SELECT 'SalesLT', 'Product', (SELECT count(*) FROM sales_product), (SELECT count(*) FROM s_product)
  UNION ALL SELECT 'SalesLT', 'ProductCategory', (SELECT count(*) FROM sales_product_category), (SELECT count(*) FROM s_product_category)
  UNION ALL SELECT 'SalesLT', 'ProductModel', (SELECT count(*) FROM sales_product_model), (SELECT count(*) FROM s_product_model)
  UNION ALL SELECT 'SalesLT', 'SalesOrderHeader', (SELECT count(*) FROM sales_order_header), (SELECT count(*) FROM s_order_header)
  UNION ALL SELECT 'SalesLT', 'SalesOrderDetail', (SELECT count(*) FROM sales_order_detail), (SELECT count(*) FROM s_order_detail)
  UNION ALL SELECT 'dbo', 'ErrorLog', (SELECT count(*) FROM error_log), (SELECT count(*) FROM s_error_log)
)
SELECT schema_name, table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(kept_rows AS BIGINT) AS kept_rows,
       CAST(source_rows - kept_rows AS BIGINT) AS removed_rows
FROM counts
"""

# City and country spellings of Silver addresses that differ only in case or white space.
ADDRESS_COUNTRY_VARIANTS_SQL = "WITH " + SILVER_CTES + r""",
vals AS (
  SELECT 'City' AS column_name, City AS value FROM s_address WHERE City IS NOT NULL
  UNION ALL SELECT 'CountryRegion', CountryRegion FROM s_address WHERE CountryRegion IS NOT NULL
)
SELECT column_name, lower(trim(regexp_replace(value, '\s+', ' ', 'g'))) AS normalised_value,
       CAST(count(DISTINCT value) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM vals GROUP BY ALL HAVING count(DISTINCT value) > 1
"""
