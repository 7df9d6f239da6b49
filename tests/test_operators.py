"""Edge cases of the load rules on small made-up inboxes."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starload import jobs
from starload.functions import dates
from starload.operators import quality
from starload.operators.dedup import load_candidates
from starload.operators.facts import append_status, conflicting_orders
from starload.operators.staging import accepted_lines, candidate_lines, number_records, stage
from starload.runtime import consecutive_index
from starload.sources.landed import raw_lines_from_folder
from tests.builders import STD, line, write_inbox


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_product_type_A_B_A_in_one_batch_ends_as_B(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", ptype="A"), line("PO1-2", ptype="B"), line("PO1-3", ptype="A")])],
        stored={"dim_products": [(7, "Guitar", "Old")]})
    out = jobs.upsert_dim_products(spark, folder)
    assert _rows(out, "product_key", "product_name", "product_type") == [(7, "Guitar", "B")]


def test_product_type_A_B_A_over_three_runs_ends_as_A(spark):
    folder = write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1", ptype="A")]),
        ("b.csv", 2, STD, "utf-8", [line("PO2-1", ptype="B")]),
        ("c.csv", 3, STD, "utf-8", [line("PO3-1", ptype="A")]),
    ])
    out = jobs.upsert_products_by_run(spark, folder)
    assert _rows(out, "product_key", "product_name", "product_type", "first_run") == [(1, "Guitar", "A", 1)]


def test_client_in_two_cases_gets_new_street_and_first_city(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", client="Acme Ltd", addr="1 High St", city="Leeds"),
        line("PO1-2", client="ACME LTD", addr="9 Low Rd", city="York"),
    ])])
    out = jobs.upsert_dim_clients(spark, folder)
    assert _rows(out, "client_key", "client_name", "delivery_address", "delivery_city") == [
        (1, "acme ltd", "9 Low Rd", "Leeds")
    ]


def test_first_null_phone_stays_null(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", phone="NA"), line("PO1-2", phone="0777"),
    ])])
    out = jobs.upsert_dim_clients(spark, folder)
    assert [r.delivery_contact_number for r in out.collect()] == [None]


def test_stored_client_keeps_city_and_key(spark):
    folder = write_inbox(
        spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", addr="2 New St", city="Hull")])],
        stored={"dim_clients": [(40, "acme ltd", "1 Old St", "Leeds", "LS1", "UK", None)]},
    )
    out = jobs.upsert_dim_clients(spark, folder)
    assert _rows(out, "client_key", "delivery_address", "delivery_city", "delivery_contact_number") == [
        (40, "2 New St", "Leeds", None)
    ]


def test_new_keys_follow_stored_maximum_in_arrival_order(spark):
    folder = write_inbox(spark, [
        ("b.csv", 1, STD, "utf-8", [line("PO2-1", product="Drum")]),
        ("a.csv", 1, STD, "utf-8", [line("PO1-1", product="Bass"), line("PO1-2", product="Flute")]),
    ], stored={"dim_products": [(3, "Guitar", "String"), (9, "Harp", "String")]})
    out = jobs.assign_surrogate_keys(spark, folder)
    assert _rows(out, "product_name", "product_key", "is_new") == [
        ("Bass", 10, True), ("Drum", 12, True), ("Flute", 11, True), ("Guitar", 3, False), ("Harp", 9, False)
    ]


def test_repeated_fact_collapses_to_lowest_record(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", qty="3"), line("PO1-1", qty="3.0"), line("PO1-1", qty="4"),
    ])])
    out = jobs.dedup_fact_orders(spark, folder)
    assert _rows(out, "RecordId", "order_number", "product_quantity") == [(0, "PO1-1", 3), (2, "PO1-1", 4)]
    rules = {r.rule: (r.violations, r.loaded) for r in jobs.validated_load(spark, folder).collect()}
    assert rules["unique"] == (1, False)


def test_quantity_rules_reject_whole_file(spark):
    folder = write_inbox(spark, [
        ("good.csv", 1, STD, "utf-8", [line("PO1-1", qty="3.0")]),
        ("bad.csv", 1, STD, "utf-8", [line("PO2-1"), line("PO2-2", qty="2.5"), line("PO2-3", up="1,299.00")]),
    ])
    rej = jobs.scan_reject_bad_files(spark, folder)
    assert _rows(rej, "file_name", "bad_lines", "first_bad_line") == [("bad.csv", 2, 2)]
    typed = jobs.cast_measures(spark, folder)
    assert _rows(typed.filter("file_id = 1"), "product_quantity", "readable") == [(3, True)]
    assert _rows(jobs.union_files(spark, folder), "file_id") == [(1,)]


def test_long_line_dropped_short_line_kept(spark):
    short = line("PO1-2")
    short["PaymentDate"] = None
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", extra=["x"]), short, line("PO1-3")])])
    assert _rows(jobs.add_record_id(spark, folder), "line_no", "RecordId") == [(2, 0), (3, 1)]
    assert _rows(jobs.load_summary_by_file(spark, folder), "lines", "long", "accepted") == [(3, 1, 2)]


def test_tokens_become_null_but_other_text_stays(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", phone="NA"), line("PO1-2", phone="#ERROR!"), line("PO1-3", phone=" NA"),
        line("PO1-4", phone="0123"),
    ])])
    counts = {r.column: (r.tokens, r.nulls) for r in jobs.scan_null_tokens(spark, folder).collect()}
    assert counts["DeliveryContactNumber"] == (1, 1)
    assert counts["Notes" if "Notes" in counts else "OrderNumber"] == (0, 0)


def test_dates_month_first_then_day_first(spark):
    df = spark.createDataFrame(
        [("05/06/2020",), ("25/06/2020",), ("06/25/2020",), ("2020-06-25",), ("31/02/2020",),
         ("TBC",), ("2020-06-25 13:45:00",), (None,)], "d string")
    got = [(r.a, r.b) for r in df.select(
        dates.parse_payment_date(F.col("d")).alias("a"),
        dates.parse_payment_date(F.col("d"), day_first=True).alias("b")).collect()]
    june25 = dt.datetime(2020, 6, 25)
    assert got == [
        (dt.datetime(2020, 5, 6), dt.datetime(2020, 6, 5)), (june25, june25), (june25, june25),
        (june25, june25), (None, None), (None, None),
        (dt.datetime(2020, 6, 25, 13, 45), dt.datetime(2020, 6, 25, 13, 45)), (None, None),
    ]


def test_transform_returns_nothing_on_unparseable_date(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", date="31/02/2025")])])
    assert jobs.transform_orders(spark, folder).count() == 0
    assert _rows(jobs.parse_payment_date(spark, folder), "valid") == [(False,)]


def test_load_instant_is_one_parameter(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO1-2")])])
    out = jobs.add_load_date(spark, folder, load_ts=ts)
    assert {r.LoadDate for r in out.collect()} == {ts.replace(tzinfo=None)}


def test_file_stems_keep_dots_spaces_and_plus(spark):
    folder = write_inbox(spark, [
        ("my file.v1.csv", 1, STD, "utf-8", [line("PO1-1")]),
        ("a+b.csv", 1, STD, "utf-8", [line("PO2-1")]),
        ("x.csv.bak", 1, STD, "utf-8", [line("PO3-1")]),
    ])
    assert _rows(jobs.tag_source_file(spark, folder), "file") == [("a+b",), ("my file.v1",)]
    assert _rows(jobs.discover_csv_files(spark, folder), "stem") == [("a+b",), ("my file.v1",)]


def test_refused_run_waits_for_next_run(spark):
    folder = write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1")]),
        ("b.csv", 2, STD, "utf-8", [line("PO2-1", country="")]),
        ("c.csv", 3, STD, "utf-8", [line("PO3-1")]),
    ])
    facts = jobs.incremental_star_load(spark, folder)
    assert _rows(facts, "order_number", "loaded_run") == [("PO1-1", 1)]
    quarantined = jobs.load_runs_with_quarantine(spark, folder)
    assert _rows(quarantined, "order_number", "loaded_run") == [("PO1-1", 1), ("PO3-1", 3)]
    archived = jobs.archive_processed_files(spark, folder)
    assert _rows(archived, "file_name", "archived_run") == [("a.csv", 1), ("b.csv", None), ("c.csv", None)]


def test_replay_of_a_run_changes_nothing(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO1-2", client="Zed")])])
    out = jobs.replay_batch_idempotent(spark, folder)
    for r in out.collect():
        assert r.rows_first == r.rows_second and r.changed == 0


def test_append_conflict_with_stored_fact(spark):
    folder = write_inbox(
        spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", qty="2"), line("PO1-2")])],
        stored={"fact_orders": [("PO1-1", 1, 1, 1, Decimal("10.00"), 1, Decimal("10.00")),
                                ("PO1-2", 1, 1, 1, Decimal("10.00"), 1, Decimal("10.00")),
                                ("PO9-9", 1, 1, 1, Decimal("5.00"), 1, Decimal("5.00"))]},
    )
    out = jobs.append_fact_orders(spark, folder)
    assert _rows(out, "order_number", "status", "versions") == [
        ("PO1-1", "conflict", 2), ("PO1-2", "replay", 1), ("PO9-9", "stored", 1)
    ]


def test_consecutive_index_is_gap_free_across_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = consecutive_index(df, ["k"], [F.floor(F.col("k") / 37)], "i", start=5)
    got = sorted((r.k, r.i) for r in out.collect())
    assert got == [(k, k + 5) for k in range(1000)]


def test_record_numbers_match_brute_force_with_small_buckets(spark, monkeypatch):
    import starload.operators.staging as staging

    monkeypatch.setattr(staging, "INDEX_BUCKET_ROWS", 4)
    rows = []
    for fid, name in ((1, "b.csv"), (2, "a.csv"), (3, "c+d.csv")):
        for n in range(1, 30):
            if (n * fid) % 7 != 3:  # lines dropped earlier leave gaps in positions
                rows.append((fid, name, 1 + fid % 2, n))
    df = spark.createDataFrame(rows, "file_id bigint, file_name string, batch_no int, line_no bigint")
    got = {(r.file_id, r.line_no): r.RecordId for r in staging.number_records(df).collect()}
    expected = {(f, n): i for i, (_, n, f) in enumerate(sorted((nm, n, f) for f, nm, _, n in rows))}
    assert got == expected
    by_run = {(r.file_id, r.line_no): r.RecordId for r in staging.number_records(df, by_run=True).collect()}
    for run in (1, 2):
        mine = sorted((nm, n, f) for f, nm, b, n in rows if b == run)
        assert {(f, n): by_run[(f, n)] for _, n, f in mine} == {(f, n): i for i, (_, n, f) in enumerate(mine)}


def test_lines_are_numbered_without_moving_them(spark):
    lines = [("b.csv", 1), ("b.csv", 64), ("b.csv", 65), ("b.csv", 70_000), ("a.csv", 2), ("a.csv", 4096), ("a.csv", 4097)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint")
    numbered = number_records(df)
    assert [(r.file_name, r.line_no) for r in numbered.orderBy("RecordId").collect()] == sorted(lines)
    assert "Window" not in numbered._jdf.queryExecution().optimizedPlan().toString()

    twice = number_records(df.union(df)).orderBy("RecordId").collect()
    assert [r.RecordId for r in twice] == list(range(14))
    assert [(r.file_name, r.line_no) for r in twice] == sorted(lines * 2)


def test_conflicting_orders_are_those_of_the_append_status(spark):
    schema = "order_number string, unit_price double, product_quantity bigint, total_price double"
    stored = spark.createDataFrame([("a", 1.0, 1, 1.0), ("b", 1.0, 1, 1.0), ("c", None, 1, 1.0), ("d", None, 2, None)], schema)
    new = spark.createDataFrame([("a", 1.001, 1, 1.0), ("b", 1.0, 2, 1.0), ("c", 1.0, 1, 1.0), ("d", None, 2, None),
                                 ("e", 1.0, 1, 2.0), ("e", 1.0, 1, 3.0)], schema)
    typed = stored.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("unit_price", "total_price")})
    expected = append_status(typed, new).where("status = 'conflict'").select("order_number")
    found = sorted(r.order_number for r in conflicting_orders(typed, new).collect())
    assert found == sorted(r.order_number for r in expected.collect()) == ["b", "c", "e"]


def test_fresh_star_revenue_matches_reference_sql_on_loaded_runs(spark, data_dir):
    import os

    from starload.reference_sql import FRESH_STAR_REVENUE_SQL
    from tests.compare import diff, duck, rows_of_duck, rows_of_spark

    folder = os.path.join(data_dir, "sf0.001")
    loaded = {r.batch_no for r in jobs.validated_load(spark, folder).filter("loaded").collect()}
    got = rows_of_spark(jobs.fresh_star_revenue(spark, folder))
    _, expected = rows_of_duck(duck(folder), FRESH_STAR_REVENUE_SQL)
    only_spark, only_sql = diff(got, [r for r in expected if r[0] in loaded])
    assert loaded and not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_new_facts_are_appended_with_keys_unless_one_conflicts(spark, tmp_path):
    stored = {"fact_orders": [("PO1-1", 1, 1, 1, Decimal("10.00"), 1, Decimal("10.00"))]}
    clean = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO2-1", qty="3")])], stored=stored)
    jobs.append_fact_orders(spark, clean, f"{tmp_path}/facts")
    appended = spark.read.parquet(f"{tmp_path}/facts")
    assert _rows(appended, "order_number", "client_key", "product_key", "payment_key", "product_quantity") == [
        ("PO2-1", 1, 1, 2, 3)]
    mixed = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", qty="2"), line("PO2-1")])], stored=stored)
    jobs.append_fact_orders(spark, mixed, f"{tmp_path}/none")
    assert not (tmp_path / "none").exists()


def test_violation_report_names_every_rule(spark, tmp_path):
    folder = write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO1-1", qty="4"), line("PO2-1", date="31/02/2025")]),
        ("b.csv", 2, STD[:13], "utf-8", [line("PO3-1")]),
    ])
    jobs.validated_load(spark, folder, f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report")
    found = {(r.batch_no, r.problem, r.column) for r in report.collect()}
    assert {(1, "unique", "order_number"), (1, "date", "payment_date"), (2, "payment_column", "payment_date")} <= found


def test_price_above_the_bound_is_null_even_if_it_rounds_down(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [
        line("PO1-1", up="99999999.994"), line("PO1-2", up="99999999.99")])])
    out = jobs.project_warehouse_columns(spark, folder)
    assert _rows(out, "line_no", "unit_price") == [(1, None), (2, Decimal("99999999.99"))]


def test_java_compiles_the_code_that_reads_lines(spark, capsys):
    """Java only interprets methods of more than 8,000 bytes, which is many times slower."""
    d = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1")])])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        candidate_lines(raw_lines_from_folder(spark, d)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_counted_violations_equal_the_listed_ones(spark):
    long = "x" * 256
    d = write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1", country="NA", city=""), line("PO2-1", addr=long, product=long),
                                    line("PO3-1", up="100000000.00", total="100000000.5", ptype="NA")]),
        ("b.csv", 2, STD, "utf-8", [line("PO4-1")]),
    ])
    cands = load_candidates(stage(accepted_lines(raw_lines_from_folder(spark, d)), by_run=True), ["batch_no"])
    counted = {(r.batch_no, r.rule): r.violations for r in
               quality.value_violations(cands, ["batch_no"]).groupBy("batch_no", "rule").agg(F.sum("violations").alias("violations")).collect()}
    bounds = quality.type_bound_violations(cands, ["batch_no"])
    assert counted == {
        (1, "not_null"): quality.not_null_violations(cands, ["batch_no"]).count(),
        (1, "decimal"): bounds.where("problem = 'overflow'").count(),
        (1, "length"): bounds.where("problem = 'length'").count(),
    } == {(1, "not_null"): 3, (1, "decimal"): 2, (1, "length"): 2}


def test_facts_are_collapsed_without_sorting(spark, capsys):
    d = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1"), line("PO1-1")])])
    facts = load_candidates(stage(accepted_lines(raw_lines_from_folder(spark, d))))["facts"]
    facts.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert facts.count() == 1
