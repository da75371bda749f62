"""Folders shared by all executors, and files inside them that tasks write and read."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticklake.session import scratch_path

#: Bytes of the rows that a task is given at a time. Spark's own limit is 10,000 rows, and so
#: many long texts are held several times over in the executor and in Python.
BATCH_BYTES = 8_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder, unique to one run."""
    return scratch_path(spark, name)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a local path or any URI pyarrow knows) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then read a table that survives the loss of executors, and its plan is
    not computed again for each of them.
    """
    spark = df.sparkSession
    path = os.path.join(new_folder(spark, name), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_arrow(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with the columns and types of ``schema``, in batches of at most
    ``BATCH_BYTES``, or as the session says, if it sets a limit of its own."""
    conf = df.sparkSession.conf
    if BATCH_SETTING not in conf.getAll:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(task, schema)
