"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result from the same tables, registered as
views under their names (``feed_files``, ``order_lines``, ``dim_clients``,
``dim_products``, ``dim_payment``, ``fact_orders``).  They are single-node
restatements of the rules, written independently of the Spark plans, and the
tests compare the two.  ``REFERENCE_SQL`` maps job names to them.
"""

from __future__ import annotations

from starload.schema import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN o.{c} IN ({_TOKENS}) THEN NULL ELSE o.{c} END AS {c}"


_FEED = [
    "OrderNumber", "ClientName", "ProductName", "ProductType", "UnitPrice", "ProductQuantity",
    "TotalPrice", "Currency", "DeliveryAddress", "DeliveryCity", "DeliveryPostcode",
    "DeliveryCountry", "DeliveryContactNumber", "PaymentType", "PaymentBillingCode", "PaymentDate",
    "Notes",
]

_PRICE = r"'^[0-9]+(\.[0-9]+)?$'"
_QTY = r"'^[0-9]+(\.0+)?$'"

# CSV lines that are not over-long, tokens nulled, measures typed, with readability.
CANDIDATE_LINES_CTE = f"""
csvl AS (
  SELECT o.file_id, f.file_name, f.batch_no, o.line_no, {", ".join(_nulled(c) for c in _FEED)}
  FROM order_lines o JOIN feed_files f USING (file_id)
  WHERE suffix(f.file_name, '.csv') AND o.extra_fields IS NULL
),
cand AS (
  SELECT *,
    CASE WHEN regexp_matches(UnitPrice, {_PRICE}) THEN CAST(UnitPrice AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_matches(ProductQuantity, {_QTY})
         THEN CAST(regexp_extract(ProductQuantity, '^([0-9]+)', 1) AS BIGINT) END AS product_quantity,
    CASE WHEN regexp_matches(TotalPrice, {_PRICE}) THEN CAST(TotalPrice AS DOUBLE) END AS total_price,
    (coalesce(regexp_matches(ProductQuantity, {_QTY}), false)
     AND (UnitPrice IS NULL OR regexp_matches(UnitPrice, {_PRICE}))
     AND (TotalPrice IS NULL OR regexp_matches(TotalPrice, {_PRICE}))) AS readable
  FROM csvl
),
rejected AS (
  SELECT file_id, file_name, count(*) FILTER (WHERE NOT readable) AS bad_lines,
         min(line_no) FILTER (WHERE NOT readable) AS first_bad_line
  FROM cand GROUP BY file_id, file_name HAVING count(*) FILTER (WHERE NOT readable) > 0
),
acc AS (
  SELECT * FROM cand WHERE file_id NOT IN (SELECT file_id FROM rejected)
)"""


def _date(c: str) -> str:
    md = rf"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y') END"
    dm = rf"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y') END"
    iso = rf"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"
    isot = (
        rf"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        rf"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )
    return f"coalesce({md}, {dm}, {iso}, {isot})"


# Accepted lines numbered in arrival order, names lower-cased, dates parsed.
STAGED_CTE = CANDIDATE_LINES_CTE + f""",
staged AS (
  SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS RecordId,
         lower(ClientName) AS client_name, {_date("PaymentDate")} AS payment_date
  FROM acc
)"""

ADD_RECORD_ID_SQL = "WITH " + STAGED_CTE + "\nSELECT file_id, line_no, RecordId FROM staged"

CAST_MEASURES_SQL = (
    "WITH " + CANDIDATE_LINES_CTE
    + "\nSELECT file_id, line_no, unit_price, product_quantity, total_price, readable FROM cand"
)

SCAN_REJECT_BAD_FILES_SQL = (
    "WITH " + CANDIDATE_LINES_CTE + "\nSELECT file_id, file_name, bad_lines, first_bad_line FROM rejected"
)

UNION_FILES_SQL = (
    "WITH " + CANDIDATE_LINES_CTE
    + "\nSELECT file_id, line_no, PaymentType, PaymentBillingCode, PaymentDate, Notes FROM acc"
)

TAG_SOURCE_FILE_SQL = (
    "WITH " + CANDIDATE_LINES_CTE
    + "\nSELECT file_id, line_no, file_name[1:length(file_name) - 4] AS file FROM acc"
)

LOWER_CLIENT_NAME_SQL = (
    "WITH " + CANDIDATE_LINES_CTE + "\nSELECT file_id, line_no, lower(ClientName) AS ClientName FROM acc"
)

PARSE_PAYMENT_DATE_SQL = "WITH " + CANDIDATE_LINES_CTE + f"""
SELECT file_id, line_no, {_date("PaymentDate")} AS PaymentDate,
       PaymentDate IS NULL OR {_date("PaymentDate")} IS NOT NULL AS valid
FROM acc"""

DISCOVER_CSV_FILES_SQL = """
SELECT file_id, file_name, file_name[1:length(file_name) - 4] AS stem,
       CAST(coalesce(len(layout), 0) AS INTEGER) AS n_columns
FROM feed_files WHERE suffix(file_name, '.csv')"""

EMPTY_INPUT_GUARD_SQL = "WITH " + CANDIDATE_LINES_CTE + """
, runs AS (
  SELECT batch_no, count(*) FILTER (WHERE suffix(file_name, '.csv')) AS csv_files
  FROM feed_files GROUP BY batch_no
), readable AS (SELECT batch_no, count(*) AS n FROM acc GROUP BY batch_no)
SELECT r.batch_no, r.csv_files, coalesce(a.n, 0) AS readable_lines,
       CASE WHEN r.csv_files = 0 THEN 'stop' WHEN coalesce(a.n, 0) = 0 THEN 'skip' ELSE 'load' END AS action
FROM runs r LEFT JOIN readable a USING (batch_no)"""

LOAD_SUMMARY_BY_FILE_SQL = "WITH " + CANDIDATE_LINES_CTE + """
, counts AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE extra_fields IS NOT NULL) AS long
  FROM order_lines GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.batch_no, suffix(f.file_name, '.csv') AS is_csv,
       coalesce(c.lines, 0) AS lines, coalesce(c.long, 0) AS long,
       suffix(f.file_name, '.csv') AND f.file_id IN (SELECT file_id FROM rejected) AS rejected,
       CASE WHEN suffix(f.file_name, '.csv') AND f.file_id NOT IN (SELECT file_id FROM rejected)
            THEN coalesce(c.lines, 0) - coalesce(c.long, 0) ELSE 0 END AS accepted
FROM feed_files f LEFT JOIN counts c USING (file_id)"""

DEDUP_CLIENTS_SQL = "WITH " + STAGED_CTE + """
SELECT RecordId, OrderNumber, client_name, DeliveryAddress AS delivery_address,
       DeliveryCity AS delivery_city, DeliveryPostcode AS delivery_postcode,
       DeliveryCountry AS delivery_country, DeliveryContactNumber AS delivery_contact_number
FROM staged
QUALIFY row_number() OVER (
  PARTITION BY client_name, DeliveryAddress, DeliveryCity, DeliveryPostcode, DeliveryCountry,
               DeliveryContactNumber ORDER BY RecordId) = 1"""

DEDUP_PAYMENTS_SQL = "WITH " + STAGED_CTE + """
SELECT RecordId, OrderNumber, PaymentBillingCode AS payment_billing_code, PaymentType AS payment_type,
       payment_date, Currency AS currency
FROM staged
QUALIFY row_number() OVER (PARTITION BY PaymentBillingCode ORDER BY RecordId) = 1"""

DEDUP_PRODUCTS_SQL = "WITH " + STAGED_CTE + """
SELECT RecordId, OrderNumber, ProductName AS product_name, ProductType AS product_type
FROM staged
QUALIFY row_number() OVER (PARTITION BY ProductName, ProductType ORDER BY RecordId) = 1"""

_DEDUP_FACTS = """
dfacts AS (
  SELECT RecordId, OrderNumber AS order_number, unit_price, product_quantity, total_price
  FROM staged
  QUALIFY row_number() OVER (
    PARTITION BY OrderNumber, unit_price, product_quantity, total_price ORDER BY RecordId) = 1
)"""

DEDUP_FACT_ORDERS_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + "\nSELECT * FROM dfacts"

CHECK_UNIQUE_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + """
, v AS (
  SELECT DISTINCT order_number, unit_price, product_quantity, total_price, true AS s FROM fact_orders
  UNION ALL
  SELECT DISTINCT order_number, TRY_CAST(unit_price AS DECIMAL(10,2)), product_quantity,
         TRY_CAST(total_price AS DECIMAL(10,2)), false FROM dfacts
), d AS (
  SELECT order_number, unit_price, product_quantity, total_price, bool_or(s) AS s
  FROM v GROUP BY ALL
)
SELECT order_number, count(*) AS versions, bool_or(s) AS stored
FROM d GROUP BY order_number HAVING count(*) >= 2"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT order_number, 'client_key' AS key_column, client_key AS key_value FROM fact_orders
WHERE client_key NOT IN (SELECT client_key FROM dim_clients)
UNION ALL
SELECT order_number, 'product_key', product_key FROM fact_orders
WHERE product_key NOT IN (SELECT product_key FROM dim_products)
UNION ALL
SELECT order_number, 'payment_key', payment_key FROM fact_orders
WHERE payment_key NOT IN (SELECT payment_key FROM dim_payment)"""

CLIENT_NAME_VARIANTS_SQL = "WITH " + CANDIDATE_LINES_CTE + """
SELECT lower(ClientName) AS client_name, count(DISTINCT ClientName) AS spellings, count(*) AS lines
FROM acc WHERE ClientName IS NOT NULL GROUP BY 1"""

PAYMENT_TYPE_CONFLICTS_SQL = "WITH " + STAGED_CTE + """
SELECT PaymentBillingCode AS payment_billing_code,
       arg_min_null(PaymentType, RecordId) AS kept_type,
       arg_max_null(PaymentType, RecordId) AS last_type,
       count(DISTINCT PaymentType) + max(CASE WHEN PaymentType IS NULL THEN 1 ELSE 0 END) AS types
FROM staged WHERE PaymentBillingCode IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT PaymentType) + max(CASE WHEN PaymentType IS NULL THEN 1 ELSE 0 END) >= 2"""

CLIENT_ADDRESS_MOVES_SQL = "WITH " + STAGED_CTE + """
, c AS (
  SELECT RecordId, client_name, DeliveryAddress AS delivery_address FROM staged
  QUALIFY row_number() OVER (
    PARTITION BY client_name, DeliveryAddress, DeliveryCity, DeliveryPostcode, DeliveryCountry,
                 DeliveryContactNumber ORDER BY RecordId) = 1
)
SELECT client_name, arg_min_null(delivery_address, RecordId) AS first_address,
       arg_max_null(delivery_address, RecordId) AS last_address, count(*) AS candidates
FROM c WHERE client_name IS NOT NULL GROUP BY 1
HAVING arg_min_null(delivery_address, RecordId) IS DISTINCT FROM arg_max_null(delivery_address, RecordId)"""

PRODUCT_TYPE_FLIPS_SQL = "WITH " + STAGED_CTE + """
, p AS (
  SELECT RecordId, ProductName, ProductType FROM staged
  QUALIFY row_number() OVER (PARTITION BY ProductName, ProductType ORDER BY RecordId) = 1
), u AS (
  SELECT ProductName, arg_max_null(ProductType, RecordId) AS upsert_type FROM p
  WHERE ProductName IS NOT NULL GROUP BY 1
), l AS (
  SELECT ProductName, arg_max_null(ProductType, RecordId) AS last_line_type FROM staged
  WHERE ProductName IS NOT NULL GROUP BY 1
)
SELECT ProductName AS product_name, upsert_type, last_line_type
FROM u JOIN l USING (ProductName) WHERE upsert_type IS DISTINCT FROM last_line_type"""

FEED_TOTALS_BY_CURRENCY_SQL = "WITH " + CANDIDATE_LINES_CTE + f"""
SELECT batch_no, Currency AS currency, count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS quantity,
       CAST(sum(CASE WHEN regexp_matches(TotalPrice, {_PRICE}) THEN CAST(TotalPrice AS DECIMAL(28,8)) END)
            AS DECIMAL(20,2)) AS total
FROM acc GROUP BY 1, 2"""

DATE_ORDER_AMBIGUITY_SQL = "WITH " + CANDIDATE_LINES_CTE + rf"""
, d AS (
  SELECT file_id, PaymentDate, PaymentBillingCode, {_date("PaymentDate")} AS parsed,
    CASE WHEN regexp_full_match(PaymentDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(PaymentDate, '%m/%d/%Y') END AS md,
    CASE WHEN regexp_full_match(PaymentDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN try_strptime(PaymentDate, '%d/%m/%Y') END AS dm
  FROM acc
)
SELECT file_id, count(*) AS lines,
       count(*) FILTER (WHERE md IS NOT NULL AND dm IS NOT NULL AND md <> dm) AS ambiguous,
       count(*) FILTER (WHERE PaymentBillingCode IS NOT NULL AND parsed IS NOT NULL
                        AND strftime(parsed, '%Y%m%d') <> split_part(PaymentBillingCode, '-', -1)) AS mismatched
FROM d GROUP BY 1"""

REVENUE_BY_PRODUCT_TYPE_CURRENCY_SQL = """
SELECT p.product_type, y.currency, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.product_quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM fact_orders f JOIN dim_products p USING (product_key) JOIN dim_payment y USING (payment_key)
GROUP BY 1, 2"""

STAR_JOIN_BACK_SQL = """
SELECT f.order_number, c.client_name, c.delivery_city, c.delivery_country, p.product_name,
       p.product_type, y.payment_billing_code, y.payment_type, y.payment_date, y.currency,
       f.unit_price, f.product_quantity, f.total_price
FROM fact_orders f LEFT JOIN dim_clients c USING (client_key)
LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_payment y USING (payment_key)"""

SCAN_DIMENSIONS_SQL = """
SELECT 'clients' AS dimension, client_name AS business_key, client_key AS surrogate_key FROM dim_clients
UNION ALL SELECT 'products', product_name, product_key FROM dim_products
UNION ALL SELECT 'payment', payment_billing_code, payment_key FROM dim_payment"""

LOOKUP_CLIENT_KEY_SQL = "WITH " + CANDIDATE_LINES_CTE + """
SELECT a.file_id, a.line_no, c.client_key FROM acc a JOIN dim_clients c ON lower(a.ClientName) = c.client_name"""

LOOKUP_PRODUCT_KEY_SQL = "WITH " + CANDIDATE_LINES_CTE + """
SELECT a.file_id, a.line_no, p.product_key FROM acc a JOIN dim_products p ON a.ProductName = p.product_name"""

LOOKUP_PAYMENT_KEY_SQL = "WITH " + CANDIDATE_LINES_CTE + """
SELECT a.file_id, a.line_no, y.payment_key FROM acc a
JOIN dim_payment y ON a.PaymentBillingCode = y.payment_billing_code"""

_PRODUCT_KEYS = """
pc AS (
  SELECT RecordId, ProductName AS product_name, ProductType AS product_type FROM staged
  WHERE ProductName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductName, ProductType ORDER BY RecordId) = 1
), pn AS (
  SELECT product_name, arg_max_null(product_type, RecordId) AS new_type, min(RecordId) AS first_rec
  FROM pc GROUP BY 1
), newp AS (
  SELECT product_name, new_type,
         (SELECT coalesce(max(product_key), 0) FROM dim_products)
           + row_number() OVER (ORDER BY first_rec) AS product_key
  FROM pn WHERE product_name NOT IN (SELECT product_name FROM dim_products)
)"""

ASSIGN_SURROGATE_KEYS_SQL = "WITH " + STAGED_CTE + "," + _PRODUCT_KEYS + """
SELECT product_name, product_key, false AS is_new FROM dim_products
UNION ALL SELECT product_name, product_key, true FROM newp"""

UPSERT_DIM_PRODUCTS_SQL = "WITH " + STAGED_CTE + "," + _PRODUCT_KEYS + """
SELECT d.product_key, d.product_name,
       CASE WHEN n.product_name IS NOT NULL THEN n.new_type ELSE d.product_type END AS product_type
FROM dim_products d LEFT JOIN pn n USING (product_name)
UNION ALL SELECT product_key, product_name, new_type FROM newp"""

PRODUCT_DIMENSION_REFRESH_REPORT_SQL = "WITH " + STAGED_CTE + "," + _PRODUCT_KEYS + """
SELECT product_name, 'new' AS change, product_key, NULL AS old_type, new_type FROM newp
UNION ALL
SELECT d.product_name, 'type', d.product_key, d.product_type, n.new_type
FROM dim_products d JOIN pn n USING (product_name)
WHERE d.product_type IS DISTINCT FROM n.new_type"""

_CLIENT_CANDIDATES = """
cc AS (
  SELECT RecordId, client_name, DeliveryAddress AS a, DeliveryCity AS city, DeliveryPostcode AS pc,
         DeliveryCountry AS country, DeliveryContactNumber AS phone
  FROM staged WHERE client_name IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_name, DeliveryAddress, DeliveryCity, DeliveryPostcode, DeliveryCountry,
                 DeliveryContactNumber ORDER BY RecordId) = 1
), cn AS (
  SELECT client_name, min(RecordId) AS first_rec, arg_max_null(a, RecordId) AS last_address,
         arg_min_null(city, RecordId) AS city, arg_min_null(pc, RecordId) AS pc,
         arg_min_null(country, RecordId) AS country, arg_min_null(phone, RecordId) AS phone
  FROM cc GROUP BY 1
)"""

UPSERT_DIM_CLIENTS_SQL = "WITH " + STAGED_CTE + "," + _CLIENT_CANDIDATES + """
SELECT d.client_key, d.client_name,
       CASE WHEN n.client_name IS NOT NULL THEN n.last_address ELSE d.delivery_address END AS delivery_address,
       d.delivery_city, d.delivery_postcode, d.delivery_country, d.delivery_contact_number
FROM dim_clients d LEFT JOIN cn n USING (client_name)
UNION ALL
SELECT (SELECT coalesce(max(client_key), 0) FROM dim_clients) + row_number() OVER (ORDER BY first_rec),
       client_name, last_address, city, pc, country, phone
FROM cn WHERE client_name NOT IN (SELECT client_name FROM dim_clients)"""

CLIENT_DIMENSION_REFRESH_REPORT_SQL = "WITH " + STAGED_CTE + "," + _CLIENT_CANDIDATES + """
SELECT client_name, 'new' AS change, NULL AS old_address, last_address AS new_address
FROM cn WHERE client_name NOT IN (SELECT client_name FROM dim_clients)
UNION ALL
SELECT d.client_name, 'address', d.delivery_address, n.last_address
FROM dim_clients d JOIN cn n USING (client_name)
WHERE d.delivery_address IS DISTINCT FROM n.last_address"""

_PAYMENT_CANDIDATES = """
yc AS (
  SELECT RecordId, PaymentBillingCode AS payment_billing_code, PaymentType AS payment_type,
         payment_date, Currency AS currency
  FROM staged WHERE PaymentBillingCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PaymentBillingCode ORDER BY RecordId) = 1
)"""

INSERT_IGNORE_DIM_PAYMENT_SQL = "WITH " + STAGED_CTE + "," + _PAYMENT_CANDIDATES + """
SELECT payment_key, payment_date, payment_type, payment_billing_code, currency FROM dim_payment
UNION ALL
SELECT (SELECT coalesce(max(payment_key), 0) FROM dim_payment) + row_number() OVER (ORDER BY RecordId),
       payment_date, payment_type, payment_billing_code, currency
FROM yc WHERE payment_billing_code NOT IN (SELECT payment_billing_code FROM dim_payment)"""

IGNORED_PAYMENT_UPDATES_SQL = "WITH " + STAGED_CTE + "," + _PAYMENT_CANDIDATES + """
SELECT d.payment_billing_code, d.payment_type AS stored_type, c.payment_type AS feed_type,
       d.payment_date AS stored_date, c.payment_date AS feed_date,
       d.currency AS stored_currency, c.currency AS feed_currency
FROM dim_payment d JOIN yc c USING (payment_billing_code)
WHERE d.payment_type IS DISTINCT FROM c.payment_type OR d.payment_date IS DISTINCT FROM c.payment_date
   OR d.currency IS DISTINCT FROM c.currency"""

APPEND_FACT_ORDERS_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + """
, v AS (
  SELECT DISTINCT order_number, unit_price, product_quantity, total_price, true AS s, false AS n
  FROM fact_orders
  UNION ALL
  SELECT DISTINCT order_number, TRY_CAST(unit_price AS DECIMAL(10,2)), product_quantity,
         TRY_CAST(total_price AS DECIMAL(10,2)), false, true FROM dfacts
), d AS (
  SELECT order_number, unit_price, product_quantity, total_price, bool_or(s) AS s, bool_or(n) AS n
  FROM v GROUP BY ALL
)
SELECT order_number,
       CASE WHEN count(*) >= 2 THEN 'conflict' WHEN NOT bool_or(n) THEN 'stored'
            WHEN bool_or(s) THEN 'replay' ELSE 'new' END AS status,
       count(*) AS versions
FROM d GROUP BY order_number"""

LOAD_AUDIT_COUNTS_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + """
SELECT 'staged' AS output, count(*) AS rows FROM staged
UNION ALL SELECT 'clients', count(*) FROM (
  SELECT DISTINCT client_name, DeliveryAddress, DeliveryCity, DeliveryPostcode, DeliveryCountry,
         DeliveryContactNumber FROM staged)
UNION ALL SELECT 'payments', count(*) FROM (SELECT DISTINCT PaymentBillingCode FROM staged)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT ProductName, ProductType FROM staged)
UNION ALL SELECT 'facts', count(*) FROM dfacts"""

_CANDIDATES = """
c_clients AS (
  SELECT RecordId, client_name, DeliveryAddress AS delivery_address, DeliveryCity AS delivery_city,
         DeliveryPostcode AS delivery_postcode, DeliveryCountry AS delivery_country,
         DeliveryContactNumber AS delivery_contact_number
  FROM staged
  QUALIFY row_number() OVER (
    PARTITION BY client_name, DeliveryAddress, DeliveryCity, DeliveryPostcode, DeliveryCountry,
                 DeliveryContactNumber ORDER BY RecordId) = 1
), c_payments AS (
  SELECT RecordId, PaymentBillingCode AS payment_billing_code, PaymentType AS payment_type,
         payment_date, Currency AS currency
  FROM staged QUALIFY row_number() OVER (PARTITION BY PaymentBillingCode ORDER BY RecordId) = 1
), c_products AS (
  SELECT RecordId, ProductName AS product_name, ProductType AS product_type
  FROM staged QUALIFY row_number() OVER (PARTITION BY ProductName, ProductType ORDER BY RecordId) = 1
)"""


def _null_rows(output: str, table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{output}' AS output, RecordId, '{c}' AS column FROM {table} WHERE {c} IS NULL" for c in cols
    )


CHECK_NOT_NULL_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + "," + _CANDIDATES + "\n" + "\nUNION ALL\n".join([
    _null_rows("clients", "c_clients", ["client_name", "delivery_address", "delivery_city",
                                        "delivery_postcode", "delivery_country"]),
    _null_rows("payments", "c_payments", ["payment_billing_code", "payment_type", "payment_date", "currency"]),
    _null_rows("products", "c_products", ["product_name", "product_type"]),
    _null_rows("facts", "dfacts", ["order_number", "unit_price", "product_quantity", "total_price"]),
])


def _long_rows(output: str, table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{output}' AS output, RecordId, '{c}' AS column, 'length' AS problem FROM {table} "
        f"WHERE length({c}) > 255" for c in cols
    )


def _money_rows(c: str) -> str:
    return (
        f"SELECT 'facts', RecordId, '{c}', 'overflow' FROM dfacts WHERE {c} > 99999999.99\n"
        f"UNION ALL SELECT 'facts', RecordId, '{c}', 'rounding' FROM dfacts "
        f"WHERE CAST({c} AS DECIMAL(38,10)) <> round(CAST({c} AS DECIMAL(38,10)), 2)"
    )


CHECK_TYPE_BOUNDS_SQL = "WITH " + STAGED_CTE + "," + _DEDUP_FACTS + "," + _CANDIDATES + "\n" + "\nUNION ALL\n".join([
    _long_rows("clients", "c_clients", ["client_name", "delivery_address", "delivery_city",
                                        "delivery_postcode", "delivery_country", "delivery_contact_number"]),
    _long_rows("payments", "c_payments", ["payment_billing_code", "payment_type", "currency"]),
    _long_rows("products", "c_products", ["product_name", "product_type"]),
    _money_rows("unit_price"),
    _money_rows("total_price"),
])

# Every run alone: numbered within the run, candidates per run, keys within the run.
FRESH_STAR_REVENUE_SQL = "WITH " + CANDIDATE_LINES_CTE + """,
runl AS (
  SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY file_name, line_no) - 1 AS RecordId
  FROM acc
), ptype AS (
  SELECT batch_no, ProductName, arg_max_null(ProductType, RecordId) AS product_type FROM (
    SELECT * FROM runl WHERE ProductName IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, ProductName, ProductType ORDER BY RecordId) = 1)
  GROUP BY ALL
), pcur AS (
  SELECT batch_no, PaymentBillingCode, Currency FROM runl WHERE PaymentBillingCode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_no, PaymentBillingCode ORDER BY RecordId) = 1
), f AS (
  SELECT * FROM runl
  WHERE ClientName IS NOT NULL AND ProductName IS NOT NULL AND PaymentBillingCode IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY batch_no, OrderNumber, unit_price, product_quantity, total_price ORDER BY RecordId) = 1
)
SELECT f.batch_no, p.product_type, c.Currency AS currency,
       CAST(sum(TRY_CAST(f.total_price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(f.product_quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM f JOIN ptype p USING (batch_no, ProductName) JOIN pcur c USING (batch_no, PaymentBillingCode)
GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT payment_key, product_key FROM fact_orders),
n AS (SELECT product_key, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_key AS product_a, y.product_key AS product_b, any_value(p.product_name) AS name_a,
       any_value(q.product_name) AS name_b, count(*) AS baskets, any_value(nx.n) AS baskets_a, any_value(ny.n) AS baskets_b,
       count(*) * (SELECT count(DISTINCT payment_key) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.payment_key = y.payment_key AND x.product_key < y.product_key
JOIN n nx ON nx.product_key = x.product_key JOIN n ny ON ny.product_key = y.product_key
LEFT JOIN dim_products p ON p.product_key = x.product_key LEFT JOIN dim_products q ON q.product_key = y.product_key
GROUP BY 1, 2"""

CLIENT_RETENTION_COHORTS_SQL = """
WITH b AS (
  SELECT client_key, payment_key, CAST(date_trunc('month', payment_date) AS DATE) AS month
  FROM fact_orders JOIN dim_payment USING (payment_key)
), c AS (
  SELECT *, min(month) OVER (PARTITION BY client_key) AS cohort_month FROM b
), s AS (
  SELECT cohort_month, count(DISTINCT client_key) AS cohort_clients FROM c GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_clients) AS cohort_clients, count(DISTINCT client_key) AS clients,
       count(DISTINCT payment_key) AS payments, count(DISTINCT client_key) / any_value(cohort_clients) AS share
FROM c JOIN s USING (cohort_month) GROUP BY 1, 2"""

REPAIR_PAYMENT_DATES_SQL = "WITH loaded AS (" + INSERT_IGNORE_DIM_PAYMENT_SQL + r"""
), d AS (
  SELECT *, CASE WHEN regexp_matches(payment_billing_code, '-[0-9]{8}$')
                 THEN CAST(try_strptime(right(payment_billing_code, 8), '%Y%m%d') AS DATE) END AS day
  FROM loaded
), r AS (
  SELECT *, CASE WHEN day IS NULL THEN payment_date
                 ELSE day + coalesce(CAST(payment_date AS TIME), TIME '00:00:00') END AS fixed
  FROM d
)
SELECT payment_key, payment_billing_code, payment_date AS loaded_date, fixed AS payment_date,
       fixed IS DISTINCT FROM payment_date AS repaired
FROM r"""

# Unicode white space, for DuckDB's regular expressions.
_SPACES = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

MERGE_DUPLICATE_CLIENTS_SQL = "WITH clients AS (" + UPSERT_DIM_CLIENTS_SQL + "), " + STAGED_CTE + f""",
keys AS (
  SELECT client_key, client_name, min(client_key) OVER (
    PARTITION BY trim(regexp_replace(lower(client_name), '{_SPACES}', ' ', 'g'))) AS kept_key
  FROM clients
), f AS (
  SELECT client_key, order_number FROM fact_orders
  UNION ALL
  SELECT client_key, OrderNumber FROM staged JOIN clients USING (client_name)
  WHERE ProductName IS NOT NULL AND PaymentBillingCode IS NOT NULL
), o AS (
  SELECT kept_key AS client_key, count(DISTINCT order_number) AS orders FROM f JOIN keys USING (client_key) GROUP BY 1
)
SELECT client_key, client_name, kept_key, coalesce(orders, 0) AS orders FROM keys LEFT JOIN o USING (client_key)"""

REFERENCE_SQL = {
    "add_record_id": ADD_RECORD_ID_SQL,
    "cast_measures": CAST_MEASURES_SQL,
    "scan_reject_bad_files": SCAN_REJECT_BAD_FILES_SQL,
    "union_files": UNION_FILES_SQL,
    "tag_source_file": TAG_SOURCE_FILE_SQL,
    "lower_client_name": LOWER_CLIENT_NAME_SQL,
    "parse_payment_date": PARSE_PAYMENT_DATE_SQL,
    "discover_csv_files": DISCOVER_CSV_FILES_SQL,
    "empty_input_guard": EMPTY_INPUT_GUARD_SQL,
    "load_summary_by_file": LOAD_SUMMARY_BY_FILE_SQL,
    "dedup_clients": DEDUP_CLIENTS_SQL,
    "dedup_payments": DEDUP_PAYMENTS_SQL,
    "dedup_products": DEDUP_PRODUCTS_SQL,
    "dedup_fact_orders": DEDUP_FACT_ORDERS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "client_name_variants": CLIENT_NAME_VARIANTS_SQL,
    "payment_type_conflicts": PAYMENT_TYPE_CONFLICTS_SQL,
    "client_address_moves": CLIENT_ADDRESS_MOVES_SQL,
    "product_type_flips": PRODUCT_TYPE_FLIPS_SQL,
    "feed_totals_by_currency": FEED_TOTALS_BY_CURRENCY_SQL,
    "date_order_ambiguity": DATE_ORDER_AMBIGUITY_SQL,
    "revenue_by_product_type_currency": REVENUE_BY_PRODUCT_TYPE_CURRENCY_SQL,
    "star_join_back": STAR_JOIN_BACK_SQL,
    "scan_dimensions": SCAN_DIMENSIONS_SQL,
    "lookup_client_key": LOOKUP_CLIENT_KEY_SQL,
    "lookup_product_key": LOOKUP_PRODUCT_KEY_SQL,
    "lookup_payment_key": LOOKUP_PAYMENT_KEY_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "upsert_dim_products": UPSERT_DIM_PRODUCTS_SQL,
    "product_dimension_refresh_report": PRODUCT_DIMENSION_REFRESH_REPORT_SQL,
    "upsert_dim_clients": UPSERT_DIM_CLIENTS_SQL,
    "client_dimension_refresh_report": CLIENT_DIMENSION_REFRESH_REPORT_SQL,
    "insert_ignore_dim_payment": INSERT_IGNORE_DIM_PAYMENT_SQL,
    "ignored_payment_updates": IGNORED_PAYMENT_UPDATES_SQL,
    "append_fact_orders": APPEND_FACT_ORDERS_SQL,
    "load_audit_counts": LOAD_AUDIT_COUNTS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_type_bounds": CHECK_TYPE_BOUNDS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "client_retention_cohorts": CLIENT_RETENTION_COHORTS_SQL,
    "repair_payment_dates": REPAIR_PAYMENT_DATES_SQL,
    "merge_duplicate_clients": MERGE_DUPLICATE_CLIENTS_SQL,
}
