"""Saved warehouses, withdrawn runs, archived files and salvaged lines on small made-up inboxes."""

import os

import pytest

from builders import STD, line, write_inbox
from starload import jobs
from starload.plans import runs
from starload.plans.salvage import salvage_runs
from starload.plans.warehouse import empty_warehouse
from starload.sources import landed
from starload.sources.archive import files_in, move_files

HEADER = ",".join(STD)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _moving_client(spark):
    """Three runs in which a client moves and a product changes its type; run 2 also has a client of its own."""
    return write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1", addr="1 First St")]),
        ("b.csv", 2, STD, "utf-8", [line("PO2-1", addr="2 Second St", ptype="Wind"), line("PO2-2", client="Only Two", addr="9 St"),
                                    line("PO3-1", qty="7")]),
        ("c.csv", 3, STD, "utf-8", [line("PO2-1", addr="2 Second St", ptype="Wind"), line("PO3-1", qty="1")]),
    ])


def test_fresh_starts_end_like_one_load(spark):
    folder = _moving_client(spark)
    once = _rows(jobs.load_runs_with_quarantine(spark, folder), "order_number", "client_key", "product_quantity", "loaded_run")
    assert _rows(jobs.resume_saved_warehouse(spark, folder), "order_number", "client_key", "product_quantity", "loaded_run") == once
    assert once == [("PO1-1", 1, 1, 1), ("PO2-1", 1, 1, 2), ("PO2-2", 2, 1, 2), ("PO3-1", 1, 7, 2)]  # run 3 conflicts


def _deliver(folder, name, text):
    (folder / name).write_text(text)


def test_a_move_can_be_repeated_but_overwrites_nothing(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    a.mkdir()
    _deliver(a, "x", "1")
    names = spark.createDataFrame([("x",)], "file_name string")
    for _ in range(2):
        move_files(names, str(a), str(b))
        assert (b / "x").read_text() == "1" and files_in(str(a), names).count() == 0
    _deliver(a, "x", "other")
    with pytest.raises(Exception, match="another file"):
        move_files(names, str(a), str(b))


def test_good_lines_of_refused_runs_load(spark, tmp_path):
    folder = write_inbox(spark, [
        ("a.csv", 1, STD, "utf-8", [line("PO1-1")]),
        ("b.csv", 2, STD, "utf-8", [
            line("PO2-1"), line("PO2-2", city="NA", date="31/02/2025"), line("PO2-3", total="100000000.00"),
            line("PO1-1", qty="2"), line("PO2-4", phone="NA"), line("PO2-5", up="1.001"), line("PO2-5", up="1.004"), line("PO2-1")]),
    ])
    lines = jobs.salvage_refused_runs(spark, folder, str(tmp_path / "faulty"))
    reasons = {2: ["date", "null"], 3: ["decimal"], 4: ["conflict"]}
    assert _rows(lines, "line_no", "quarantined", "reasons") == [(n, n in reasons, reasons.get(n, [])) for n in range(1, 9)]
    assert _rows(spark.read.parquet(str(tmp_path / "faulty")), "OrderNumber") == [("PO1-1",), ("PO2-2",), ("PO2-3",)]

    raw, files = landed.raw_lines_from_folder(spark, folder), landed.manifest(landed.read_table(spark, folder, "feed_files"))
    inbox = runs.prepare_inbox(raw, files)
    first = runs.load_run(empty_warehouse(spark), inbox, [1], 1)
    _, outcome = salvage_runs(first.state, inbox, [2], 3)
    assert outcome.loaded and _rows(outcome.state.facts, "order_number", "loaded_run") == [
        ("PO1-1", 1), ("PO2-1", 3), ("PO2-4", 3), ("PO2-5", 3)]


def test_prices_equal_after_rounding_are_appended_once(spark, tmp_path):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", up="10.001"), line("PO1-1", up="10.004")])])
    jobs.append_fact_orders(spark, folder, str(tmp_path / "facts"))
    assert _rows(spark.read.parquet(str(tmp_path / "facts")), "order_number", "client_key") == [("PO1-1", 1)]


def test_transform_fails_on_a_date_that_is_none(spark):
    folder = write_inbox(spark, [("a.csv", 1, STD, "utf-8", [line("PO1-1", date="31/02/2025")])])
    with pytest.raises(ValueError, match="31/02/2025"):
        jobs.transformed_batch(spark, folder)
