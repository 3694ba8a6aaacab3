"""Files that tasks write and read themselves, in any store that pyarrow can open.

A task may run twice, so each attempt writes files under names of its own and returns one row
for each; Spark commits those rows as a table beside the files, and readers open only files
that the table lists. What a lost attempt leaves behind is never read.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.session import run_dir

ROW = "__row__"


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path on it of a URI or a local path, in Hadoop's spelling too."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """The URI of a new file for this task attempt, and a stream to write it."""
    task = TaskContext.get()
    uri = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}{suffix}"
    fs, path = locate(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, fs.open_output_stream(path)


def write_listed(rows: DataFrame, folder: str, write: Callable, schema: str) -> DataFrame:
    """Run write (Arrow batches in, one batch for each file out) on every partition and return
    the table of the files written, once all are complete."""
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return rows.sparkSession.read.parquet(f"{folder}/files")


def one_file_each(files: DataFrame) -> DataFrame:
    """The table of files dealt out so that tasks share the files evenly."""
    n = max(files.count(), 1)
    return files.repartitionByRange(n, "file")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the shared folder and read back, so that what follows
    neither computes them again nor depends on the executors that did."""
    folder = run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def keyed_rows(rows: DataFrame) -> DataFrame:
    """The rows stored with a number of their own in column ROW, by which each can be found again
    whatever its other columns hold."""
    return stored(rows.withColumn(ROW, F.monotonically_increasing_id()), "keyed-rows")
