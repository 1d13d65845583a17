"""Logs of micro-batches: one folder for each batch, and a fixed place for each feed, so that a stream resumes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlark.session import shared_dir
from ledgerlark.sources.versions import completed


def stream_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where the stream ``name`` over ``folder`` keeps its log and checkpoint: the same on every call."""
    return f"{shared_dir(spark)}/streams/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def logged(spark: SparkSession, log: str, schema: StructType, batches: list[int] | None = None) -> DataFrame:
    """All rows of the given batches; by default, of all finished ones."""
    numbers = completed(spark, log, "batch") if batches is None else batches
    paths = [f"{log}/batch={number}" for number in numbers]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def feed_pattern(path: str) -> str:
    """A file source needs a folder or a glob; a single file is turned into a one-file glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path
