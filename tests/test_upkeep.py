"""Client history, merged clients, repaired dates, traced lines and sales questions on small made-up inboxes."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from builders import STD, line, write_inbox
from pyspark.sql import functions as F
from starload import jobs
from starload.functions import dates
from starload.operators import clients, sales

ONE = Decimal(1)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _three_runs(spark):
    """A client that moves and returns, in runs of which the third is refused (no country)."""
    stored = {"dim_clients": [(5, "acme ltd", "0 Old St", "Leeds", "LS1", "UK", None), (9, "idle", "1 St", "York", "Y1", "UK", "1")]}
    return write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1", addr="1 First St"), line("PO1-2", addr="2 Second St"), line("PO1-1", addr="1 First St")]),
        ("b.csv", 2, STD, "utf-8", [line("PO2-1", addr="2 Second St"), line("PO2-2", client="New")]),
        ("c.csv", 3, STD, "utf-8", [line("PO3-1", addr="3 Third St", country="")]),
        ("d.csv", 4, STD, "utf-8", [line("PO4-1", addr="2 Second St", phone="NA"), line("PO1-1", addr="2 Second St", phone="NA")]),
    ], stored)


def test_history_keeps_each_version_once(spark, tmp_path):
    folder = _three_runs(spark)
    history = jobs.build_client_history(spark, folder, str(tmp_path / "history"))
    # The last candidate of run 1 is the second address: the repeated first line is no new one.
    assert _rows(history, "client_name", "version", "delivery_address", "delivery_contact_number", "from_run", "to_run") == [
        ("acme ltd", 1, "0 Old St", None, 0, 1), ("acme ltd", 2, "2 Second St", "0123", 1, 4),
        ("acme ltd", 3, "2 Second St", None, 4, None), ("idle", 1, "1 St", "1", 0, None), ("new", 1, "1 High St", "0123", 2, None)]
    assert spark.read.parquet(str(tmp_path / "history")).count() == 5
    # Any run loaded again adds no version.
    columns = ["client_key", "version", *clients.DELIVERY, "from_run", "to_run"]
    again = history.where("from_run > 0").select("client_key", *clients.DELIVERY, "from_run")
    same_state = again.where("from_run = 1").withColumn("from_run", F.lit(2))
    assert _rows(clients.client_history(history, again.unionByName(same_state)), *columns) == _rows(history, *columns)


def test_clients_apart_by_white_space_become_one(spark, tmp_path):
    stored = {"dim_clients": [(3, "acme  ltd ", "1 St", "Leeds", "LS1", "UK", None), (7, "acme\u00a0ltd", "2 St", "York", "Y1", "UK", None),
                              (8, "acme-ltd", "3 St", "York", "Y1", "UK", None)],
              "fact_orders": [("PO7-1", 7, 1, 1, ONE, 1, ONE), ("PO0-1", 99, 1, 1, ONE, 1, ONE)]}
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO7-1", client="ACME-Ltd")])], stored)
    merged = jobs.merge_duplicate_clients(spark, folder, str(tmp_path / "merged"))
    assert _rows(merged, "client_key", "client_name", "kept_key", "orders") == [
        (3, "acme  ltd ", 3, 2), (7, "acme\u00a0ltd", 3, 0), (8, "acme-ltd", 8, 1), (9, "acme ltd", 3, 0)]
    dim, facts = (spark.read.parquet(str(tmp_path / "merged" / t)) for t in ("dim_clients", "fact_orders"))
    assert _rows(dim, "client_key", "delivery_address") == [(3, "1 St"), (8, "1 High St")]
    assert _rows(facts, "order_number", "client_key") == [("PO0-1", 99), ("PO1-1", 3), ("PO7-1", 3), ("PO7-1", 8)]
    assert clients.surviving_keys(dim).where("client_key != kept_key").isEmpty()


def test_dates_take_the_day_of_the_billing_code(spark):
    misread = dt.datetime(2024, 5, 3, 14, 20, 0, 250000)
    cases = [("PO7-20240305", misread, dt.datetime(2024, 3, 5, 14, 20, 0, 250000)), ("PO7-20240305", None, dt.datetime(2024, 3, 5)),
             ("PO7-20240231", misread, misread), ("PO7-20240305\n", misread, misread), ("PO7-00000101", misread, misread),
             ("20240305", misread, misread), ("PO-120240305", misread, misread), (None, misread, misread), ("x", None, None)]
    df = spark.createDataFrame([(i, code, date) for i, (code, date, _) in enumerate(cases)], "i int, code string, date timestamp_ntz")
    once = df.withColumn("date", dates.corrected_by_code(F.col("date"), F.col("code")))
    assert [r.date for r in once.orderBy("i").collect()] == [want for _, _, want in cases]
    twice = once.withColumn("date", dates.corrected_by_code(F.col("date"), F.col("code")))
    assert _rows(twice, "i", "date") == _rows(once, "i", "date")


def test_every_line_has_one_fate(spark):
    lines = [line("PO1-1"), line("PO1-1"), line("PO1-2", extra=["more"])]
    folder = write_inbox(spark, [
        ("b.csv", 1, STD, "utf-8", lines), ("a.csv", 1, STD, "utf-8", [line("PO1-1")]), ("a.txt", 1, STD, "utf-8", [line("PO1-1")]),
        ("bad.csv", 2, STD, "utf-8", [line("PO2-1"), line("PO2-2", qty="x"), line("PO2-3", extra=["more"])]),
        ("c.csv", 3, STD, "utf-8", [line("PO3-1", country="")]), ("d.csv", 4, STD, "utf-8", [line("PO1-1"), line("PO4-1")]),
    ])
    traced = jobs.trace_order_lines(spark, folder)
    assert _rows(traced, "file_id", "line_no", "fate", "source_file_id", "source_line_no") == [
        (1, 1, "repeat", 2, 1), (1, 2, "repeat", 2, 1), (1, 3, "long", None, None), (2, 1, "loaded", 2, 1), (3, 1, "not_csv", None, None),
        (4, 1, "rejected_file", None, None), (4, 2, "rejected_file", None, None), (4, 3, "long", None, None),
        (5, 1, "refused_run", None, None), (6, 1, "repeat", 2, 1), (6, 2, "loaded", 6, 2)]


def test_pairs_of_large_baskets_are_all_found(spark):
    rng = random.Random(5)
    baskets = {1: set(range(60)), 2: {3}, **{p: set(rng.sample(range(80), rng.randint(1, 6))) for p in range(3, 40)}}
    rows = [(p, k) for p, ks in baskets.items() for k in ks]
    want = sorted(pair for ks in baskets.values() for pair in itertools.combinations(sorted(ks), 2))
    for block in (7, 512):
        pairs = sales.basket_pairs(spark.createDataFrame(rows, "payment_key bigint, product_key bigint"), block)
        assert sorted(tuple(r) for r in pairs.collect()) == want


def test_sales_questions_leave_out_rows_without_keys(spark):
    facts = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 1, 2), (1, 2, 1), (2, None, 1), (None, 2, 2), (2, 3, None)],
                                  "client_key bigint, payment_key bigint, product_key bigint")
    products = spark.createDataFrame([(1, "Guitar")], "product_key bigint, product_name string")
    payments = spark.createDataFrame([(1, dt.datetime(2023, 12, 31, 23)), (2, dt.datetime(2024, 2, 1)), (3, None)],
                                     "payment_key bigint, payment_date timestamp_ntz")
    together = [tuple(r) for r in sales.products_bought_together(facts, products).collect()]
    assert together == [(1, 2, "Guitar", None, 2, 2, 2, 1.0)]
    assert _rows(sales.retention_cohorts(facts, payments), "cohort_month", "months_later", "cohort_clients", "clients", "payments", "share") == [
        (dt.date(2023, 12, 1), 0, 1, 1, 1, 1.0), (dt.date(2023, 12, 1), 2, 1, 1, 1, 1.0)]
    assert sales.products_bought_together(facts.limit(0), products).isEmpty()
    assert sales.retention_cohorts(facts.limit(0), payments).isEmpty()
