"""Named jobs over a folder of tables.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed inbox
(``feed_files``, ``order_lines``) and the stored star (``dim_clients``,
``dim_products``, ``dim_payment``, ``fact_orders``) as parquet, and returns a
DataFrame.  Jobs that load runs write their intermediate states under the
session's ``spark.checkpoint.dir``.

Jobs that read the delivered CSV files themselves live in
``starload.sources.inbox`` and ``starload.streaming``; they take the inbox
folder and the delivery manifest instead.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import dates, measures, text
from starload.operators import clients as C
from starload.operators import dedup, dimensions, facts, quality, reports, sales
from starload.operators.staging import (
    UnparseableDates,
    accepted_lines,
    candidate_lines,
    csv_lines,
    fail_on_unparseable_dates,
    is_long,
    is_short,
    number_records,
    rejected_files,
    stage,
    unparseable_dates,
)
from starload.plans import fresh
from starload.plans import runs as R
from starload.plans import validation
from starload.plans.salvage import salvage_runs
from starload.plans.saved import SavedWarehouse
from starload.plans.tracing import trace_lines
from starload.plans.warehouse import read_stored, star_rows
from starload.runtime import (
    INDEX_BUCKET_ROWS,
    consecutive_index,
    materialize,
    new_scratch_path,
    scalar,
    tune_session,
    written,
)
from starload.schema import MAX_MONEY, MONEY_TYPE, WAREHOUSE_NAMES
from starload.sources.landed import manifest, raw_lines_from_folder, read_table


def _raw(spark, folder):
    tune_session(spark)
    return raw_lines_from_folder(spark, folder)


def _accepted(spark, folder):
    return accepted_lines(_raw(spark, folder))


def _staged(spark, folder, load_ts=None, by_run=False, persist=True):
    """The staged batch; ``persist`` writes it once when several outputs read it."""
    return stage(_accepted(spark, folder), load_ts=load_ts, by_run=by_run, persist=persist)


def staged_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The whole inbox staged as one batch."""
    return _staged(spark, folder)


def _stored(spark, folder):
    return read_stored(spark, folder)


def _manifest(spark, folder):
    return manifest(read_table(spark, folder, "feed_files"))


def _inbox(spark, folder):
    return R.staged_by_run(R.prepare_inbox(_raw(spark, folder), _manifest(spark, folder)))


# ---------------------------------------------------------------- staging


def add_load_date(spark: SparkSession, folder: str, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Every accepted line with the run's single load instant."""
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    return _accepted(spark, folder).select(
        "file_id", "line_no", F.lit(load_ts).cast("timestamp").alias("LoadDate")
    )


def add_record_id(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines numbered 0..n-1 in arrival order, materialised once."""
    numbered = materialize(number_records(_accepted(spark, folder)), "numbered")
    return numbered.select("file_id", "line_no", "RecordId")


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed measures of every CSV line that is not over-long, with a readability flag."""
    return candidate_lines(_raw(spark, folder)).select(
        "file_id", "line_no", "unit_price", "product_quantity", "total_price", "readable"
    )


def lower_client_name(spark: SparkSession, folder: str) -> DataFrame:
    return _accepted(spark, folder).select(
        "file_id", "line_no", text.lower_name(F.col("ClientName")).alias("ClientName")
    )


def parse_payment_date(spark: SparkSession, folder: str, day_first: bool = False) -> DataFrame:
    acc = _accepted(spark, folder)
    parsed = dates.parse_payment_date(F.col("PaymentDate"), day_first)
    return acc.select(
        "file_id", "line_no", parsed.alias("PaymentDate"),
        (F.col("PaymentDate").isNull() | parsed.isNotNull()).alias("valid"),
    )


def format_payment_date(spark: SparkSession, folder: str) -> DataFrame:
    """ISO text of parsed dates; date-only when every date of the batch is at midnight."""
    acc = _accepted(spark, folder).withColumn(
        "_d", dates.parse_payment_date(F.col("PaymentDate"))
    )
    all_midnight = scalar(acc.agg(F.bool_and(F.coalesce(dates.is_midnight(F.col("_d")), F.lit(True)))), True)
    pattern = dates.DATE_ONLY if all_midnight else dates.DATE_TIME
    return acc.select("file_id", "line_no", F.date_format("_d", pattern).alias("payment_date_text"))


def tag_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return _accepted(spark, folder).select(
        "file_id", "line_no", text.file_stem(F.col("file_name")).alias("file")
    )


def transformed_batch(spark: SparkSession, folder: str, load_ts: _dt.datetime | None = None) -> DataFrame:
    """The staged batch; fails when any date text is no date."""
    return fail_on_unparseable_dates(_staged(spark, folder, load_ts)).select(
        "RecordId", "file", "OrderNumber", F.col("client_name").alias("ClientName"),
        F.col("payment_date").alias("PaymentDate"), "LoadDate",
    )


def transform_orders(spark: SparkSession, folder: str, load_ts: _dt.datetime | None = None) -> DataFrame:
    """The staged batch, or no rows at all if ``transformed_batch`` fails."""
    try:
        return transformed_batch(spark, folder, load_ts)
    except UnparseableDates:
        return spark.createDataFrame([], "RecordId bigint, file string, OrderNumber string, ClientName string, "
                                         "PaymentDate timestamp_ntz, LoadDate timestamp")


def union_files(spark: SparkSession, folder: str) -> DataFrame:
    return _accepted(spark, folder).select(
        "file_id", "line_no", "PaymentType", "PaymentBillingCode", "PaymentDate", "Notes"
    )


def project_warehouse_columns(spark: SparkSession, folder: str) -> DataFrame:
    acc = _accepted(spark, folder)
    cols = [F.col("file_id"), F.col("line_no")]
    for src, dst in WAREHOUSE_NAMES.items():
        if src == "ClientName":
            cols.append(text.lower_name(F.col(src)).alias(dst))
        elif src in ("UnitPrice", "TotalPrice"):
            exact = measures.exact_price(F.col(src))
            fits = exact <= F.lit(MAX_MONEY).cast(MONEY_TYPE)
            cols.append(F.when(fits, exact.try_cast(MONEY_TYPE)).alias(dst))
        elif src == "ProductQuantity":
            cols.append(F.col("product_quantity").alias(dst))
        elif src == "PaymentDate":
            continue
        else:
            cols.append(F.col(src).alias(dst))
    return acc.select(*cols)


# ---------------------------------------------------------------- scans


def discover_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows of files a load reads ('.csv' as the last suffix), with stems."""
    m = _manifest(spark, folder)
    return m.filter(text.is_csv_name(F.col("file_name"))).select(
        "file_id", "file_name", text.file_stem(F.col("file_name")).alias("stem"),
        F.col("n_header").alias("n_columns"),
    )


def scan_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return reports.null_token_counts(csv_lines(_raw(spark, folder)))


def scan_reject_bad_files(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Files with unreadable measures, written as the rejects table."""
    rejects = rejected_files(candidate_lines(_raw(spark, folder))).select(
        "file_id", "file_name", "bad_lines", "first_bad_line"
    )
    return written(rejects, rejects_dir, "rejected_files")


def empty_input_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: CSV files, readable lines and whether to stop, skip or load."""
    m = _manifest(spark, folder)
    files = m.groupBy("batch_no").agg(F.count_if(text.is_csv_name(F.col("file_name"))).alias("csv_files"))
    lines = _accepted(spark, folder).groupBy("batch_no").agg(F.count(F.lit(1)).alias("readable_lines"))
    j = files.join(lines, "batch_no", "left").withColumn(
        "readable_lines", F.coalesce("readable_lines", F.lit(0)).cast("bigint")
    )
    action = (
        F.when(F.col("csv_files") == 0, "stop").when(F.col("readable_lines") == 0, "skip").otherwise("load")
    )
    return j.select("batch_no", "csv_files", "readable_lines", action.alias("action"))


def load_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    m = _manifest(spark, folder)
    counts = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_long()).alias("long")
    )
    rej = rejected_files(candidate_lines(raw)).select("file_id", F.lit(True).alias("_rej"))
    j = m.join(counts, "file_id", "left").join(rej, "file_id", "left")
    is_csv = text.is_csv_name(F.col("file_name"))
    lines = F.coalesce("lines", F.lit(0)).cast("bigint")
    long = F.coalesce("long", F.lit(0)).cast("bigint")
    rejected = is_csv & F.coalesce("_rej", F.lit(False))
    accepted = F.when(is_csv & ~rejected, lines - long).otherwise(F.lit(0)).cast("bigint")
    return j.select(
        "file_id", "file_name", "batch_no", is_csv.alias("is_csv"), lines.alias("lines"),
        long.alias("long"), rejected.alias("rejected"), accepted.alias("accepted"),
    )


def skip_bad_lines_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: lines, over-long, short and kept lines (landed-table view)."""
    m = _manifest(spark, folder).filter(text.is_csv_name(F.col("file_name")))
    c = _raw(spark, folder).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_long()).alias("long"),
        F.count_if(is_short()).alias("short"),
    )
    j = m.select("file_id").join(c, "file_id", "left").na.fill(0, ["lines", "long", "short"])
    return j.select("file_id", "lines", "long", "short", (F.col("lines") - F.col("long")).alias("kept"))


# ---------------------------------------------------------------- candidates


def dedup_clients(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_clients(_staged(spark, folder, persist=False))


def dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_payments(_staged(spark, folder, persist=False))


def dedup_products(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_products(_staged(spark, folder, persist=False))


def dedup_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_fact_orders(_staged(spark, folder, persist=False))


def load_audit_counts(spark: SparkSession, folder: str, load_ts: _dt.datetime | None = None,
                      audit_folder: str | None = None) -> DataFrame:
    """Row counts of the batch's outputs, appended with the load instant to an audit table."""
    load_ts = load_ts or _dt.datetime.now(_dt.timezone.utc)
    staged = _staged(spark, folder, load_ts)
    audit = R.write_load_audit(
        staged, dedup.load_candidates(staged), load_ts,
        audit_folder or new_scratch_path(spark, "load_audit"),
    )
    return audit.filter(F.col("LoadDate") == F.lit(load_ts).cast("timestamp")).select("output", "rows")


# ---------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(dedup.load_candidates(_staged(spark, folder)))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_bound_violations(dedup.load_candidates(_staged(spark, folder)))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    stored = read_table(spark, folder, "fact_orders")
    return facts.check_unique(stored, dedup.dedup_fact_orders(_staged(spark, folder, persist=False)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return quality.foreign_key_violations(s.fact_orders(), s.clients, s.products, s.payments)


def validated_load(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Quality gate of every run, each loaded alone onto empty tables, in one pass.

    Every violation is written per run to ``report_dir`` as the gate's report:
    nulls in NOT NULL columns, text and money out of bounds, order numbers with
    several versions, texts that are no date, and, without a RecordId, runs
    whose files all lack the payment date.
    """
    staged = _staged(spark, folder, by_run=True)
    m = _manifest(spark, folder)
    cands = dedup.written_candidates(staged, ["batch_no"])
    report = quality.not_null_violations(cands, ["batch_no"]).withColumn("problem", F.lit("null")).unionByName(
        quality.type_bound_violations(cands, ["batch_no"])
    )
    repeated = quality.duplicate_order_numbers(cands["facts"], ["batch_no"]).select("batch_no", "order_number")
    undated = validation.payment_column_missing(m).filter("violations > 0")
    for rows, output, column, problem in (
        (cands["facts"].join(repeated, ["batch_no", "order_number"], "left_semi"), "facts", "order_number", "unique"),
        (unparseable_dates(staged), "payments", "payment_date", "date"),
        (undated.withColumn("RecordId", F.lit(None).cast("bigint")), "payments", "payment_date", "payment_column"),
    ):
        report = report.unionByName(rows.select(
            "batch_no", F.lit(output).alias("output"), "RecordId", F.lit(column).alias("column"),
            F.lit(problem).alias("problem"),
        ))
    report.write.mode("errorifexists").partitionBy("batch_no").parquet(
        report_dir or new_scratch_path(spark, "violations")
    )
    viol = validation.rule_violations(staged, cands, m)
    return validation.rule_table(m, viol)


# ---------------------------------------------------------------- reports


def approx_distinct_clients_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_clients_by_country(_accepted(spark, folder))


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_profile(_accepted(spark, folder))


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_name_variants(_accepted(spark, folder))


def payment_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_type_conflicts(_staged(spark, folder, persist=False))


def product_type_flips(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staged(spark, folder)
    return reports.product_type_flips(staged, dedup.dedup_products(staged))


def client_address_moves(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_address_moves(dedup.dedup_clients(_staged(spark, folder, persist=False)))


def feed_totals_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.totals_by_currency(_accepted(spark, folder))


def date_order_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    acc = _accepted(spark, folder).withColumn("payment_date", dates.parse_payment_date(F.col("PaymentDate")))
    return reports.date_order_ambiguity(acc)


def revenue_by_product_type_currency(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return reports.revenue_by_product_type_currency(s.fact_orders(), s.products, s.payments)


def star_join_back(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return reports.star_join_back(s.fact_orders(), s.clients, s.products, s.payments)


def scan_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    parts = [
        s.clients.select(F.lit("clients").alias("dimension"), F.col("client_name").alias("business_key"),
                         F.col("client_key").alias("surrogate_key")),
        s.products.select(F.lit("products").alias("dimension"), F.col("product_name").alias("business_key"),
                          F.col("product_key").alias("surrogate_key")),
        s.payments.select(F.lit("payment").alias("dimension"),
                          F.col("payment_billing_code").alias("business_key"),
                          F.col("payment_key").alias("surrogate_key")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- dimensions


def upsert_dim_products(spark: SparkSession, folder: str, dimension_dir: str | None = None) -> DataFrame:
    """The product dimension after the batch, written as a new table."""
    s = _stored(spark, folder)
    products = dimensions.upsert_products(s.products, dedup.dedup_products(_staged(spark, folder, persist=False)))
    return written(products, dimension_dir, "dim_products")


def upsert_dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return dimensions.upsert_clients(s.clients, dedup.dedup_clients(_staged(spark, folder, persist=False)))


def insert_ignore_dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return dimensions.insert_ignore_payments(s.payments, dedup.dedup_payments(_staged(spark, folder, persist=False)))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    keyed = dimensions.assign_product_keys(s.products, dedup.dedup_products(_staged(spark, folder, persist=False)))
    return keyed.select("product_name", "product_key", "is_new")


def ignored_payment_updates(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return dimensions.ignored_payment_updates(s.payments, dedup.dedup_payments(_staged(spark, folder, persist=False)))


def client_dimension_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    ch = dimensions.client_changes(s.clients, dedup.dedup_clients(_staged(spark, folder, persist=False)))
    new = F.col("client_key").isNull()
    moved = F.col("has_candidate") & ~F.col("stored_address").eqNullSafe(F.col("new_address"))
    return ch.filter(new | moved).select(
        "client_name",
        F.when(new, "new").otherwise("address").alias("change"),
        F.col("stored_address").alias("old_address"),
        F.col("new_address").alias("new_address"),
    )


def product_dimension_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    keyed = dimensions.assign_product_keys(s.products, dedup.dedup_products(_staged(spark, folder, persist=False)))
    changed = F.col("has_candidate") & ~F.col("stored_type").eqNullSafe(F.col("new_type"))
    return keyed.filter(F.col("is_new") | changed).select(
        "product_name",
        F.when(F.col("is_new"), "new").otherwise("type").alias("change"),
        "product_key",
        F.col("stored_type").alias("old_type"),
        F.col("new_type").alias("new_type"),
    )


def upsert_products_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's product candidates applied in turn, computed in one set-based pass.

    Applying runs one after another leaves, per name, the type of the last
    run's last candidate, and numbers new names by (first run, first line).
    """
    s = _stored(spark, folder)
    cands = dedup.dedup_products(_staged(spark, folder, by_run=True), ["batch_no"])
    cands = cands.filter(F.col("product_name").isNotNull())
    agg = cands.groupBy("product_name").agg(
        F.max(F.struct("batch_no", "RecordId", "product_type")).alias("_last"),
        F.min(F.struct("batch_no", "RecordId")).alias("_first"),
    ).select(
        "product_name", F.col("_last.product_type").alias("new_type"),
        F.col("_first.batch_no").alias("first_run"), F.col("_first.RecordId").alias("first_record"),
    )
    j = s.products.join(agg, "product_name", "full_outer")
    old = j.filter(F.col("product_key").isNotNull()).select(
        "product_key", "product_name",
        F.when(F.col("first_run").isNotNull(), F.col("new_type")).otherwise(F.col("product_type"))
        .alias("product_type"),
        F.lit(0).alias("first_run"),
    )
    start = dimensions.max_key(s.products, "product_key") + 1
    new = _index_by_first_run(j.filter(F.col("product_key").isNull()).drop("product_key"), "product_key", start)
    new = new.select("product_key", "product_name", F.col("new_type").alias("product_type"), "first_run")
    return old.unionByName(new)


def _index_by_first_run(df: DataFrame, out: str, start: int) -> DataFrame:
    """Number new members by (first_run, first_record) from ``start``."""
    return consecutive_index(
        df, ["first_run", "first_record"],
        [F.col("first_run"), F.floor(F.col("first_record") / INDEX_BUCKET_ROWS)], out, start,
    )


def upsert_clients_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's client candidates applied in turn, computed in one set-based pass."""
    s = _stored(spark, folder)
    first_cols = dimensions.CLIENT_FIRST
    cands = dedup.dedup_clients(_staged(spark, folder, by_run=True), ["batch_no"])
    cands = cands.filter(F.col("client_name").isNotNull())
    agg = cands.groupBy("client_name").agg(
        F.min(F.struct("batch_no", "RecordId", *first_cols)).alias("_first"),
        F.max(F.struct("batch_no", "RecordId", "delivery_address")).alias("_last"),
    ).select(
        "client_name",
        F.col("_first.batch_no").alias("first_run"),
        F.col("_first.RecordId").alias("first_record"),
        *[F.col(f"_first.{c}").alias(f"new_{c}") for c in first_cols],
        F.col("_last.delivery_address").alias("new_address"),
        F.col("_last.batch_no").alias("address_run"),
    )
    j = s.clients.join(agg, "client_name", "full_outer")
    old = j.filter(F.col("client_key").isNotNull()).select(
        "client_key", "client_name",
        F.when(F.col("address_run").isNotNull(), F.col("new_address")).otherwise(F.col("delivery_address"))
        .alias("delivery_address"),
        *first_cols,
        F.lit(0).alias("first_run"),
        F.coalesce("address_run", F.lit(0)).alias("address_run"),
    )
    start = dimensions.max_key(s.clients, "client_key") + 1
    new = _index_by_first_run(j.filter(F.col("client_key").isNull()).drop("client_key"), "client_key", start)
    new = new.select(
        "client_key", "client_name", F.col("new_address").alias("delivery_address"),
        *[F.col(f"new_{c}").alias(c) for c in first_cols], "first_run", "address_run",
    )
    return old.unionByName(new).select(
        "client_key", "client_name", "delivery_address", *first_cols,
        F.col("first_run").cast("int"), F.col("address_run").cast("int"),
    )


# ---------------------------------------------------------------- facts


def lookup_client_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    acc = _accepted(spark, folder).withColumn("client_name", text.lower_name(F.col("ClientName")))
    return facts.lookup_client_key(acc, s.clients).select("file_id", "line_no", "client_key")


def lookup_product_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return facts.lookup_product_key(_accepted(spark, folder), s.products).select(
        "file_id", "line_no", "product_key"
    )


def lookup_payment_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return facts.lookup_payment_key(_accepted(spark, folder), s.payments).select(
        "file_id", "line_no", "payment_key"
    )


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The batch's facts with the keys of the updated dimensions."""
    return _built_facts(spark, folder, _staged(spark, folder))


def _built_facts(spark, folder, staged):
    s = _stored(spark, folder)
    cands = dedup.written_candidates(staged)
    clients = materialize(dimensions.upsert_clients(s.clients, cands["clients"]), "dim_clients")
    products = materialize(dimensions.upsert_products(s.products, cands["products"]), "dim_products")
    payments = materialize(dimensions.insert_ignore_payments(s.payments, cands["payments"]), "dim_payment")
    return facts.build_fact_orders(staged, clients, products, payments)


def append_fact_orders(spark: SparkSession, folder: str, facts_dir: str | None = None) -> DataFrame:
    """Status of every order number.

    Without conflicts the new facts are appended, with their keys, to the table
    in ``facts_dir``; a single conflict keeps the whole batch out.
    """
    stored = read_table(spark, folder, "fact_orders")
    staged = _staged(spark, folder)
    status = materialize(facts.append_status(stored, dedup.dedup_fact_orders(staged)), "append_status")
    if status.filter("status = 'conflict'").isEmpty():
        new = facts.facts_to_append(stored, _built_facts(spark, folder, staged))
        new.write.mode("append").parquet(facts_dir or new_scratch_path(spark, "fact_orders"))
    return status


# ---------------------------------------------------------------- runs


def _run_outputs(outcomes, initial):
    fact_table = R.final_facts(outcomes, initial)
    return fact_table.select(
        "order_number", "client_key", "product_key", "payment_key", "unit_price",
        "product_quantity", "total_price", "loaded_run",
    )


def incremental_star_load(spark: SparkSession, folder: str) -> DataFrame:
    initial = _stored(spark, folder)
    outcomes = R.incremental_load(initial, _inbox(spark, folder), policy="carry")
    return _run_outputs(outcomes, initial)


def incremental_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run of the run-by-run load: the runs it held, whether it loaded,
    the blocking rules that fired and the facts it appended, for the operators' log."""
    initial = _stored(spark, folder)
    outcomes = R.incremental_load(initial, _inbox(spark, folder), policy="carry")
    rows = [
        (o.run, ",".join(str(b) for b in o.batches), o.loaded, ",".join(o.blocking_rules()),
         o.appended.count() if o.appended is not None else 0)
        for o in outcomes
    ]
    return spark.createDataFrame(
        rows, "batch_no int, runs_held string, loaded boolean, blocking_rules string, appended bigint"
    )


def load_runs_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    initial = _stored(spark, folder)
    inbox = _inbox(spark, folder)
    outcomes = R.incremental_load(initial, inbox, policy="quarantine")
    materialize(R.quarantine_table(inbox, outcomes), "quarantine")
    return _run_outputs(outcomes, initial)


SAVED_COLUMNS = ["order_number", "client_key", "client_name", "delivery_address", "product_key", "product_name",
                 "product_type", "payment_key", "payment_billing_code", "payment_date", "unit_price", "product_quantity",
                 "total_price", "loaded_run"]
WITHDRAWN_COLUMNS = ["order_number", "client_name", "delivery_address", "product_name", "product_type",
                     "payment_billing_code", "payment_type", "unit_price", "product_quantity", "total_price", "loaded_run"]


def _saved_loads(spark, folder, warehouse_dir):
    """A saved warehouse after each delivery run was loaded in a start of its own,
    which knows only the saved folder and that run's files."""
    place = warehouse_dir or new_scratch_path(spark, "saved_warehouse")
    SavedWarehouse(spark, place).create(_stored(spark, folder))
    files = _manifest(spark, folder)
    for run in sorted(r.batch_no for r in files.select("batch_no").distinct().collect()):
        own = F.col("batch_no") == run
        SavedWarehouse(spark, place).load(R.prepare_inbox(_raw(spark, folder).where(own), files.where(own)), [run], run)
    return SavedWarehouse(spark, place)


def resume_saved_warehouse(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """The facts with their dimensions after loading each run onto the warehouse saved by the one before."""
    return star_rows(_saved_loads(spark, folder, warehouse_dir).open()).select(*SAVED_COLUMNS)


def withdraw_delivery_run(spark: SparkSession, folder: str, withdrawn_run: int = 2,
                          warehouse_dir: str | None = None) -> DataFrame:
    """The facts with their dimensions after one loaded run was taken back out."""
    saved = _saved_loads(spark, folder, warehouse_dir)
    saved.withdraw(withdrawn_run)
    return star_rows(saved.open()).select(*WITHDRAWN_COLUMNS)


def salvage_refused_runs(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every line of the refused runs with the reasons that keep it out; the others are loaded.

    The faulty lines are written whole to ``quarantine_dir``.
    """
    initial, inbox = _stored(spark, folder), _inbox(spark, folder)
    outcomes = R.incremental_load(initial, inbox, policy="quarantine")
    refused = [o.run for o in outcomes if not o.loaded]
    judged, _ = salvage_runs(outcomes[-1].state, inbox, refused, max(o.run for o in outcomes) + 1)
    written(judged.where(F.size("reasons") > 0), quarantine_dir, "faulty_lines")
    return judged.select("file_id", "line_no", (F.size("reasons") > 0).alias("quarantined"), "reasons")


def archive_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """When each delivered file leaves the inbox under run-by-run loading."""
    initial = _stored(spark, folder)
    inbox = _inbox(spark, folder)
    outcomes = R.incremental_load(initial, inbox, policy="carry")
    return R.archive_runs(inbox.manifest, outcomes).select(
        "file_id", "file_name", F.col("archived_run").cast("int")
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four tables after each run when every run replaces them.

    Runs loaded onto empty tables do not depend on each other, so all runs are
    built in one set-based pass; each loaded run's tables are written
    partitioned by run, and a refused run keeps the previous run's tables.
    """
    m = _manifest(spark, folder)
    stars = fresh.fresh_stars(_staged(spark, folder, by_run=True), m, new_scratch_path(spark, "refresh"))
    runs = sorted(r.batch_no for r in m.select("batch_no").distinct().collect())
    rows = fresh.refresh_counts(stars, runs)
    return spark.createDataFrame(rows, "batch_no int, table string, replaced boolean, rows bigint")


def fresh_star_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and lines by run, product type and currency, from the star
    each delivery run builds alone from its own files (refused runs give no rows)."""
    stars = fresh.fresh_stars(_staged(spark, folder, by_run=True), _manifest(spark, folder))
    run = ["batch_no"]
    j = stars.facts.join(stars.products.select(*run, "product_key", "product_type"), run + ["product_key"]) \
        .join(stars.payments.select(*run, "payment_key", "currency"), run + ["payment_key"])
    return j.groupBy(F.col("batch_no").cast("int").alias("batch_no"), "product_type", "currency").agg(
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
        F.sum("product_quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def replay_batch_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Each run loaded twice onto the stored tables: the second load changes nothing."""
    initial = _stored(spark, folder)
    inbox = _inbox(spark, folder)
    rows = []
    for run in inbox.runs():
        first = R.load_run(initial, inbox, [run], run)
        second = R.load_run(first.state, inbox, [run], run)
        after = second.state.tables()
        sizes = [reports.table_difference(t.drop("loaded_run"), after[name].drop("loaded_run")).select(
            F.lit(name).alias("table"), "*") for name, t in first.state.tables().items()]
        rows += [(run, *r) for r in reduce(DataFrame.unionByName, sizes).collect()]
    return spark.createDataFrame(
        rows, "batch_no int, table string, rows_first bigint, rows_second bigint, changed bigint"
    )


# ---------------------------------------------------------------- upkeep of the star


def build_client_history(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Every version of the clients' delivery details over the accepted runs, written as a new table."""
    initial = _stored(spark, folder)
    outcomes = R.incremental_load(initial, _inbox(spark, folder), policy="quarantine")
    clients, versions = outcomes[-1].state.clients if outcomes else initial.clients, C.stored_versions(initial.clients)
    staged = [o.staged for o in outcomes if o.loaded]
    details = [C.run_details(lines, clients) for lines in staged] or [versions.limit(0)]
    history = C.client_history(versions, reduce(DataFrame.unionByName, details))
    named = history.join(clients.select("client_key", "client_name"), "client_key")
    return written(named.select("client_key", "client_name", "version", *C.DELIVERY, "from_run", "to_run"),
                   history_dir, "dim_clients_history")


def merge_duplicate_clients(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Which client each one was merged into, with the orders it has after that.

    The merged dimension and the facts under their new client keys are written as new
    tables to ``warehouse_dir``.
    """
    s, staged = _stored(spark, folder), _staged(spark, folder)
    clients = materialize(dimensions.upsert_clients(s.clients, dedup.dedup_clients(staged)), "dim_clients")
    keys = materialize(C.surviving_keys(clients), "client_keys")
    built = _built_facts(spark, folder, staged).withColumns({c: measures.money(F.col(c)) for c in ("unit_price", "total_price")})
    stored = s.fact_orders()
    place = warehouse_dir or new_scratch_path(spark, "merged")
    written(C.merged_clients(clients, keys), f"{place}/dim_clients", "dim_clients")
    moved = written(C.redirected_facts(stored.unionByName(built.select(*stored.columns)), keys), f"{place}/fact_orders", "facts")
    orders = moved.groupBy("client_key").agg(F.countDistinct("order_number").alias("orders"))
    return keys.join(orders, "client_key", "left").select(
        "client_key", "client_name", "kept_key", F.coalesce("orders", F.lit(0)).alias("orders"))


def repair_payment_dates(spark: SparkSession, folder: str, dimension_dir: str | None = None) -> DataFrame:
    """Each payment's date before and after its day was taken from the billing code.

    The repaired dimension is written as a new table.
    """
    loaded = materialize(insert_ignore_dim_payment(spark, folder), "dim_payment")
    day = dates.corrected_by_code(F.col("payment_date"), F.col("payment_billing_code"))
    repaired = loaded.withColumn("loaded_date", F.col("payment_date")).withColumn("payment_date", day)
    written(repaired.select(*loaded.columns), dimension_dir, "dim_payment")
    return repaired.select("payment_key", "payment_billing_code", "loaded_date", "payment_date",
                           (~F.col("payment_date").eqNullSafe(F.col("loaded_date"))).alias("repaired"))


def trace_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The fate of every delivered line, and the line from which its order was loaded."""
    initial, inbox = _stored(spark, folder), _inbox(spark, folder)
    outcomes = R.incremental_load(initial, inbox, policy="quarantine")
    return trace_lines(_raw(spark, folder), inbox, outcomes, R.final_facts(outcomes, initial))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return sales.products_bought_together(s.fact_orders(), s.products)


def client_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return sales.retention_cohorts(s.fact_orders(), s.payments)
