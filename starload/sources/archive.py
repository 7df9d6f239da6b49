"""Moving delivered files between folders of one storage."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from starload.runtime import materialize
from starload.sources.storage import storage_of


def files_in(folder: str, names: DataFrame) -> DataFrame:
    """The rows of ``names`` whose ``file_name`` lies in the folder.

    Tasks ask the storage for each name, so this also finds the empty and hidden
    files that Spark's file sources pass over.
    """

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            paths = [storage_of(f"{folder}/{name}") for name in rows["file_name"]]
            yield rows[[storage.get_file_info(path).type == pafs.FileType.File for storage, path in paths]]

    return names.mapInPandas(present, names.schema)


def move_files(files: DataFrame, source: str, target: str) -> DataFrame:
    """Move the files named by ``file_name`` from one folder to another; returns their names.

    Tasks rename the files in place, so names and contents stay. A move may be
    repeated after a crash: a file that is only in ``target`` already has moved. It
    is an error if both folders hold the name with different sizes, or neither does.
    """
    storage, inner = storage_of(target)
    storage.create_dir(inner)

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for names in batches:
            for name in names["file_name"]:
                storage, old = storage_of(f"{source}/{name}")
                new = storage_of(f"{target}/{name}")[1]
                before, after = storage.get_file_info([old, new])
                absent = pafs.FileType.NotFound
                if before.type == absent and after.type == absent:
                    raise FileNotFoundError(f"{name} is in neither {source} nor {target}")
                if before.type != absent:
                    if after.type != absent and after.size != before.size:
                        raise FileExistsError(f"{target} holds another file named {name}")
                    storage.move(old, new)
            yield names

    return materialize(files.select("file_name").distinct().mapInPandas(move, "file_name string"), "moved_files")
