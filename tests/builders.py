"""Small landed inboxes built by tests.  All names, addresses and codes are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from starload.schema import FEED_COLUMNS, TEXT_COLUMNS

STD = list(FEED_COLUMNS)


def line(order, client="Acme Ltd", product="Guitar", ptype="String", up="10.00", qty="1",
         total="10.00", cur="GBP", addr="1 High St", city="Leeds", post="LS1", country="UK",
         phone="0123", ptype_pay="Debit", code=None, date="01/02/2024", notes=None, extra=None):
    code = code or f"{order.split('-')[0]}-20240102"
    values = dict(zip(STD, [order, client, product, ptype, up, qty, total, cur, addr, city, post,
                            country, phone, ptype_pay, code, date]))
    values["Notes"] = notes
    values["extra_fields"] = extra
    return values


def write_inbox(spark, files, stored=None, folder=None):
    """files: list of (file_name, batch_no, layout, encoding, [line dicts]).

    Writes feed_files, order_lines and the four stored tables (empty unless
    given) as parquet and returns the folder.
    """
    folder = folder or tempfile.mkdtemp(prefix="inbox-test-")
    ff, ol = [], []
    for fid, (name, batch, layout, enc, lines) in enumerate(files, start=1):
        ff.append((fid, name, layout, enc, batch, dt.datetime(2024, 1, fid)))
        for n, values in enumerate(lines, start=1):
            row = {c: (values.get(c) if c in layout else None) for c in TEXT_COLUMNS}
            ol.append((row["OrderNumber"], fid, n, *[row[c] for c in TEXT_COLUMNS[1:]],
                       values.get("extra_fields")))
    spark.createDataFrame(
        ff, "file_id bigint, file_name string, layout array<string>, encoding string, batch_no int, "
            "delivered_at timestamp"
    ).write.parquet(os.path.join(folder, "feed_files.parquet"))
    schema = ("OrderNumber string, file_id bigint, line_no bigint, "
              + ", ".join(f"{c} string" for c in TEXT_COLUMNS[1:]) + ", extra_fields array<string>")
    spark.createDataFrame(ol, schema).write.parquet(os.path.join(folder, "order_lines.parquet"))
    stored = stored or {}
    schemas = {
        "dim_clients": "client_key bigint, client_name string, delivery_address string, delivery_city string, "
                       "delivery_postcode string, delivery_country string, delivery_contact_number string",
        "dim_products": "product_key bigint, product_name string, product_type string",
        "dim_payment": "payment_key bigint, payment_date timestamp_ntz, payment_type string, "
                       "payment_billing_code string, currency string",
        "fact_orders": "order_number string, client_key bigint, product_key bigint, payment_key bigint, "
                       "unit_price decimal(10,2), product_quantity bigint, total_price decimal(10,2)",
    }
    for t, s in schemas.items():
        spark.createDataFrame(stored.get(t, []), s).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder
