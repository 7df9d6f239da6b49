"""Column names, types and constants of the order feed and the star schema.

The feed is a CSV export of order lines whose header names bind fields to
columns.  The warehouse is a star of three dimensions and one fact table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen feed columns, in the order of the standard export header.
FEED_COLUMNS = [
    "OrderNumber",
    "ClientName",
    "ProductName",
    "ProductType",
    "UnitPrice",
    "ProductQuantity",
    "TotalPrice",
    "Currency",
    "DeliveryAddress",
    "DeliveryCity",
    "DeliveryPostcode",
    "DeliveryCountry",
    "DeliveryContactNumber",
    "PaymentType",
    "PaymentBillingCode",
    "PaymentDate",
]

# Optional free-text column some shops append after the feed columns.
NOTES = "Notes"
TEXT_COLUMNS = FEED_COLUMNS + [NOTES]

MEASURE_COLUMNS = ["UnitPrice", "ProductQuantity", "TotalPrice"]

# Texts a field may hold that stand for "no value": the empty field and the
# default missing-value markers of common spreadsheet and dataframe tools.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]

# Declared bounds of the warehouse: VARCHAR(255) text and DECIMAL(10, 2) money.
MAX_TEXT_LENGTH = 255
MONEY_TYPE = T.DecimalType(10, 2)
MAX_MONEY = "99999999.99"
SUM_MONEY_TYPE = T.DecimalType(20, 2)

# Feed column -> warehouse column.
WAREHOUSE_NAMES = {
    "OrderNumber": "order_number",
    "ClientName": "client_name",
    "ProductName": "product_name",
    "ProductType": "product_type",
    "UnitPrice": "unit_price",
    "ProductQuantity": "product_quantity",
    "TotalPrice": "total_price",
    "Currency": "currency",
    "DeliveryAddress": "delivery_address",
    "DeliveryCity": "delivery_city",
    "DeliveryPostcode": "delivery_postcode",
    "DeliveryCountry": "delivery_country",
    "DeliveryContactNumber": "delivery_contact_number",
    "PaymentType": "payment_type",
    "PaymentBillingCode": "payment_billing_code",
    "PaymentDate": "payment_date",
}


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_CLIENTS = _struct(
    [
        ("client_key", T.LongType()),
        ("client_name", T.StringType()),
        ("delivery_address", T.StringType()),
        ("delivery_city", T.StringType()),
        ("delivery_postcode", T.StringType()),
        ("delivery_country", T.StringType()),
        ("delivery_contact_number", T.StringType()),
    ]
)

DIM_PRODUCTS = _struct(
    [
        ("product_key", T.LongType()),
        ("product_name", T.StringType()),
        ("product_type", T.StringType()),
    ]
)

DIM_PAYMENT = _struct(
    [
        ("payment_key", T.LongType()),
        ("payment_date", T.TimestampNTZType()),
        ("payment_type", T.StringType()),
        ("payment_billing_code", T.StringType()),
        ("currency", T.StringType()),
    ]
)

FACT_ORDERS = _struct(
    [
        ("order_number", T.StringType()),
        ("client_key", T.LongType()),
        ("product_key", T.LongType()),
        ("payment_key", T.LongType()),
        ("unit_price", MONEY_TYPE),
        ("product_quantity", T.LongType()),
        ("total_price", MONEY_TYPE),
    ]
)

WAREHOUSE_TABLES = {
    "dim_clients": DIM_CLIENTS,
    "dim_products": DIM_PRODUCTS,
    "dim_payment": DIM_PAYMENT,
    "fact_orders": FACT_ORDERS,
}

# Business key of each warehouse table.
BUSINESS_KEYS = {
    "dim_clients": "client_name",
    "dim_products": "product_name",
    "dim_payment": "payment_billing_code",
    "fact_orders": "order_number",
}

# Surrogate key of each dimension.
SURROGATE_KEYS = {
    "dim_clients": "client_key",
    "dim_products": "product_key",
    "dim_payment": "payment_key",
}

# Columns the warehouse declares NOT NULL, per load output.
REQUIRED_COLUMNS = {
    "clients": [
        "client_name",
        "delivery_address",
        "delivery_city",
        "delivery_postcode",
        "delivery_country",
    ],
    "payments": ["payment_billing_code", "payment_type", "payment_date", "currency"],
    "products": ["product_name", "product_type"],
    "facts": ["order_number", "unit_price", "product_quantity", "total_price"],
}
