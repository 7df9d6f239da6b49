"""Loading an inbox folder and then moving its files out of the way."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans import runs as R
from starload.plans.saved import SavedWarehouse
from starload.runtime import materialize
from starload.sources import inbox
from starload.sources.archive import files_in, move_files


def load_inbox(saved: SavedWarehouse, inbox_dir: str, processed_dir: str, manifest: DataFrame, run: int,
               load_ts: _dt.datetime | None = None) -> bool:
    """Load what lies in the inbox as one run; if it is accepted, move all of its files.

    Files of every kind move, also those the load does not read. They move after
    the new version of the warehouse is in place, which lists them. If a crash
    leaves some behind, the next call moves them before it looks for new files, so
    none is loaded twice. A refused run moves nothing: its files wait.
    """
    last = saved.history()[-1]
    if last.loaded and last.source:
        move_files(saved.spark.read.parquet(f"{last.source}/files"), inbox_dir, processed_dir)

    there = materialize(files_in(inbox_dir, manifest.select("file_id", "file_name", "encoding")), "inbox_names")
    if there.isEmpty():
        return False
    files = inbox.files_with_headers(inbox.list_files(saved.spark, inbox_dir, "*"), manifest)
    raw = materialize(inbox.raw_lines(saved.spark, inbox_dir, manifest, files), "raw_lines").withColumn(
        "batch_no", F.lit(run))
    listed = there.join(files.select("file_name", F.col("fields").alias("layout")), "file_name", "left").withColumn(
        "batch_no", F.lit(run))
    outcome = saved.load(R.prepare_inbox(raw, R.manifest_of(listed)), [run], run, load_ts)
    if outcome.loaded:
        move_files(there, inbox_dir, processed_dir)
    return outcome.loaded


def processed_files(saved: SavedWarehouse, processed_dir: str) -> DataFrame:
    """``file_id``, ``file_name``, ``moved_run`` of each loaded file that is in the processed folder."""
    found = None
    for entry in saved.history():
        if entry.loaded and entry.source:
            files = saved.spark.read.parquet(f"{entry.source}/files").select(
                "file_id", "file_name", F.lit(entry.run).alias("moved_run"))
            found = files if found is None else found.unionByName(files)
    if found is None:
        return saved.spark.createDataFrame([], "file_id long, file_name string, moved_run int")
    return files_in(processed_dir, found)
