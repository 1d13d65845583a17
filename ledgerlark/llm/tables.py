"""Reading corpus tables, keeping intermediate tables in the shared folder, and joins to small tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.session import shared_dir

#: Tables measured at or below this many bytes are broadcast; larger ones are joined by shuffling.
BROADCAST_BYTES = 32 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the cluster's shared folder."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a compressed table in the shared folder and read it back.

    What follows is computed from files that outlive any executor, and a table used
    several times is computed once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcasting if its measured text size is within ``limit``."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("n")).first()["n"] or 0
    return F.broadcast(table) if size <= limit else table


def null_safe_key(column: str) -> Column:
    """A text key for grouping and equality joins in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))
