"""Reference SQL (DuckDB dialect) for the single-table standardisation steps."""

TRIM_STRINGS_SQL = """
SELECT CustomerID, NameStyle, trim(Title, ' ') AS Title, trim(FirstName, ' ') AS FirstName,
       trim(MiddleName, ' ') AS MiddleName, trim(LastName, ' ') AS LastName, trim(Suffix, ' ') AS Suffix,
       trim(CompanyName, ' ') AS CompanyName, trim(SalesPerson, ' ') AS SalesPerson,
       trim(EmailAddress, ' ') AS EmailAddress, trim(Phone, ' ') AS Phone,
       trim(PasswordHash, ' ') AS PasswordHash, trim(PasswordSalt, ' ') AS PasswordSalt,
       trim(rowguid, ' ') AS rowguid, ModifiedDate
FROM sales_customer
"""

PARSE_DATE_COLUMNS_SQL = r"""
SELECT * REPLACE (
  CASE WHEN regexp_full_match(SellStartDate, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
       THEN TRY_CAST(SellStartDate AS TIMESTAMP) END AS SellStartDate,
  CASE WHEN regexp_full_match(SellEndDate, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
       THEN TRY_CAST(SellEndDate AS TIMESTAMP) END AS SellEndDate,
  CASE WHEN regexp_full_match(DiscontinuedDate, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?')
       THEN TRY_CAST(DiscontinuedDate AS TIMESTAMP) END AS DiscontinuedDate)
FROM sales_product
"""

TRIM_POSTAL_CODE_SQL = """
SELECT * REPLACE (trim(CAST(PostalCode AS VARCHAR), ' ') AS PostalCode) FROM sales_address
"""

SNAKE_CASE_COLUMNS_SQL = """
SELECT SalesOrderID AS sales_order_id, RevisionNumber AS revision_number, OrderDate AS order_date,
       DueDate AS due_date, ShipDate AS ship_date, Status AS status, OnlineOrderFlag AS online_order_flag,
       SalesOrderNumber AS sales_order_number, PurchaseOrderNumber AS purchase_order_number,
       AccountNumber AS account_number, CustomerID AS customer_id, ShipToAddressID AS ship_to_address_id,
       BillToAddressID AS bill_to_address_id, ShipMethod AS ship_method,
       CreditCardApprovalCode AS credit_card_approval_code, SubTotal AS sub_total, TaxAmt AS tax_amt,
       Freight AS freight, TotalDue AS total_due, Comment AS comment, rowguid, ModifiedDate AS modified_date
FROM sales_order_header
"""

DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderID, SalesOrderDetailID
                               ORDER BY ModifiedDate DESC NULLS LAST, rowguid NULLS LAST) AS rn
  FROM sales_order_detail)
WHERE rn = 1
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM error_log"

VALIDATE_CUSTOMER_SQL = """
SELECT * FROM sales_customer WHERE CustomerID IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
"""

VALIDATE_PRODUCT_SQL = """
SELECT * FROM sales_product
WHERE ProductID IS NOT NULL AND Name IS NOT NULL
  AND (ListPrice IS NULL OR ListPrice >= 0) AND (StandardCost IS NULL OR StandardCost >= 0)
"""

VALIDATE_ADDRESS_SQL = """
SELECT * REPLACE (trim(PostalCode, ' ') AS PostalCode) FROM sales_address
WHERE AddressID IS NOT NULL AND City IS NOT NULL
"""

VALIDATE_ORDER_HEADER_SQL = """
SELECT * FROM sales_order_header
WHERE SalesOrderID IS NOT NULL AND OrderDate IS NOT NULL
  AND TotalDue >= 0 AND SubTotal >= 0 AND TaxAmt >= 0 AND Freight >= 0
"""

VALIDATE_ORDER_DETAIL_SQL = """
SELECT * FROM sales_order_detail
WHERE SalesOrderID IS NOT NULL AND SalesOrderDetailID IS NOT NULL AND ProductID IS NOT NULL
  AND OrderQty > 0 AND UnitPrice >= 0 AND UnitPriceDiscount >= 0
"""

VALIDATE_PRODUCT_CATEGORY_SQL = """
SELECT * FROM sales_product_category WHERE ProductCategoryID IS NOT NULL AND Name IS NOT NULL
"""

VALIDATE_PRODUCT_MODEL_SQL = """
SELECT * FROM sales_product_model WHERE ProductModelID IS NOT NULL AND Name IS NOT NULL
"""
