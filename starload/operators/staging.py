"""From raw lines to the staged batch.

The load reads only files whose name ends in '.csv'.  Over-long lines (more
fields than the header) are dropped; short lines stay with their missing fields
null.  Missing-value tokens become null.  A file that holds one unreadable
measure is rejected whole.  The accepted lines are numbered 0..n-1 in arrival
order (file name by code point, then line number) and stamped with the run's
load instant; the numbered batch is materialised once so every output sees the
same RecordId.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import dates, measures, text
from starload.runtime import materialize, running_offsets
from starload.schema import FEED_COLUMNS, TEXT_COLUMNS

# Positions of a file that are numbered together: 64 words of 64 bits at most.
INDEX_BUCKET_ROWS = 1 << 12


def csv_lines(raw: DataFrame) -> DataFrame:
    """Lines of files whose name ends in '.csv'."""
    return raw.filter(text.is_csv_name(F.col("file_name")))


def is_long():
    """The line has more fields than its file's header."""
    return F.col("is_long")


def is_short():
    """The line ends before its file's last header column."""
    return F.col("is_short")


def with_null_tokens(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace missing-value tokens by null in ``columns``."""
    return df.withColumns({c: text.null_tokens(F.col(c)) for c in columns})


def with_measures(df: DataFrame) -> DataFrame:
    """Add typed ``unit_price``, ``product_quantity``, ``total_price`` and ``readable``."""
    up, q, tp = F.col("UnitPrice"), F.col("ProductQuantity"), F.col("TotalPrice")
    return df.withColumns(
        {
            "unit_price": measures.price(up),
            "product_quantity": measures.quantity(q),
            "total_price": measures.price(tp),
        }
    ).withColumn("readable", measures.readable(
        F.col("product_quantity"), (up, F.col("unit_price")), (tp, F.col("total_price"))))


def candidate_lines(raw: DataFrame) -> DataFrame:
    """CSV lines that are not over-long, tokens nulled, measures typed."""
    lines = csv_lines(raw).filter(~is_long())
    return with_measures(with_null_tokens(lines))


def rejected_files(candidates: DataFrame) -> DataFrame:
    """Files with at least one unreadable line: file_id, file_name, batch_no, bad_lines, first_bad_line.

    A per-file aggregate with map-side combine, so a huge file costs one
    partial row per task.
    """
    bad = ~F.col("readable")
    return (
        candidates.groupBy("file_id", "file_name", "batch_no")
        .agg(
            F.count_if(bad).alias("bad_lines"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .filter(F.col("bad_lines") > 0)
    )


def accepted_lines(raw: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Lines that reach staging: CSV, not over-long, in a file without unreadable measures.

    The rejects table (one row per bad file) is materialised once, so plans
    that read the accepted lines several times (numbering, dedup) do not
    re-scan the measures to find bad files.
    """
    cands = candidate_lines(raw)
    if rejects is None:
        rejects = materialize(rejected_files(cands), "rejected_files")
    return cands.join(rejects.select("file_id"), "file_id", "left_anti")


def number_records(accepted: DataFrame, by_run: bool = False) -> DataFrame:
    """Add ``RecordId``: 0..n-1 in order of file name (code point) then line number.

    With ``by_run`` the numbering restarts for each ``batch_no``.

    ``line_no`` is a line's position in its file. A small table holds, for each
    bucket of ``INDEX_BUCKET_ROWS`` positions, which of them have a line, in words
    of 64 bits. A running sum over the buckets in arrival order gives each its first
    number, and the bits before a line give its place within the bucket. So the
    lines are neither sorted nor shuffled for it, whichever were dropped. Only
    buckets that hold a position twice are numbered by a window.
    """
    keys = (["batch_no"] if by_run else []) + ["file_name", "_bucket"]
    at = F.pmod(F.col("line_no") - 1, F.lit(INDEX_BUCKET_ROWS)).cast("int")
    word, bit = F.shiftright(at, 6), at.bitwiseAND(63)
    placed = accepted.withColumn("_bucket", F.floor((F.col("line_no") - 1) / INDEX_BUCKET_ROWS))
    words = placed.groupBy(*keys, word.alias("_word")).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or(_bit(bit)).alias("_bits"))
    held = F.array_sort(F.collect_list(F.struct("_word", "_bits", "_n")))
    buckets = words.groupBy(*keys).agg(
        F.sum("_n").alias("_n"), F.bool_or(F.col("_n") != F.bit_count("_bits")).alias("_twice"),
        F.bit_or(_bit(F.col("_word"))).alias("_words"), held.alias("_held"))
    buckets = buckets.select(
        *keys, "_n", "_twice", "_words", F.col("_held._bits").alias("_bits"),
        F.transform("_held", lambda _, i: F.aggregate(
            F.slice("_held", F.lit(1), i), F.lit(0).cast("bigint"), lambda total, x: total + x["_n"])).alias("_before"))
    offsets = running_offsets(buckets, ["file_name", "_bucket"], keys[:-2]).drop("_n")

    lines = placed.join(offsets, keys, "inner")
    found = _bits_below("_words", word).cast("int")
    inside = F.get("_before", found) + _bits_below(F.get("_bits", found), bit)
    numbered = lines.withColumn("RecordId", (F.col("_off") + inside).cast("bigint"))
    if not offsets.filter("_twice").isEmpty():
        within = Window.partitionBy(*keys).orderBy("line_no")
        numbered = numbered.filter(~F.col("_twice")).unionByName(lines.filter("_twice").withColumn(
            "RecordId", (F.col("_off") + F.row_number().over(within) - 1).cast("bigint")))
    return numbered.drop("_bucket", "_twice", "_words", "_bits", "_before", "_off")


def _bit(place: Column) -> Column:
    """The 64-bit number with only the bit at ``place`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _bits_below(bits: Column | str, place: Column) -> Column:
    """How many bits are set below ``place``."""
    bits = F.col(bits) if isinstance(bits, str) else bits
    from_place_on = F.call_function("shiftleft", F.lit(-1).cast("bigint"), place)
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(from_place_on)))


def transform(numbered: DataFrame, load_ts: _dt.datetime | None = None,
              day_first: bool = False) -> DataFrame:
    """Add the staging columns: file stem, lower-cased name, parsed date, load instant.

    ``load_ts`` is captured once per run by the caller (now, in UTC, if not
    given), so every row, partition and retry sees the same instant.
    """
    if load_ts is None:
        load_ts = _dt.datetime.now(_dt.timezone.utc)
    return numbered.withColumns(
        {
            "file": text.file_stem(F.col("file_name")),
            "client_name": text.lower_name(F.col("ClientName")),
            "payment_date": dates.parse_payment_date(F.col("PaymentDate"), day_first),
            "LoadDate": F.lit(load_ts).cast("timestamp"),
        }
    )


STAGED_COLUMNS = (
    ["RecordId", "file_id", "file_name", "file", "batch_no", "line_no"]
    + TEXT_COLUMNS
    + ["client_name", "unit_price", "product_quantity", "total_price", "payment_date", "LoadDate"]
)


def stage(accepted: DataFrame, load_ts: _dt.datetime | None = None, by_run: bool = False,
          day_first: bool = False, persist: bool = True) -> DataFrame:
    """Number and transform accepted lines; materialise the result once."""
    staged = transform(number_records(accepted, by_run), load_ts, day_first).select(*STAGED_COLUMNS)
    return materialize(staged, "staged") if persist else staged


def unparseable_dates(staged: DataFrame) -> DataFrame:
    """Staged lines whose non-null PaymentDate text no date style parses."""
    return staged.filter(F.col("PaymentDate").isNotNull() & F.col("payment_date").isNull())


class UnparseableDates(ValueError):
    """A batch holds payment dates that are no dates."""


def fail_on_unparseable_dates(staged: DataFrame) -> DataFrame:
    """Raise when any staged date text is no date; otherwise return the batch."""
    bad = unparseable_dates(staged).select("file_name", "line_no", "PaymentDate").limit(5).collect()
    if bad:
        shown = ", ".join(f"{r.file_name}:{r.line_no} {r.PaymentDate!r}" for r in bad)
        raise UnparseableDates(f"unparseable payment dates in the batch: {shown}")
    return staged


__all__ = [
    "FEED_COLUMNS",
    "accepted_lines",
    "candidate_lines",
    "csv_lines",
    "number_records",
    "rejected_files",
    "stage",
    "transform",
    "with_measures",
    "with_null_tokens",
]
