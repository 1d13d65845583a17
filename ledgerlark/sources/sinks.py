"""Table sinks: overwrite a dimension, report counts.

Row counts are gathered with ``observe`` during the write, so
reporting costs no second pass over the data.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlark.session import shared_dir

log = logging.getLogger("ledgerlark")


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder holding written tables: ``warehouse`` if given, else below the shared folder."""
    return (warehouse or f"{shared_dir(spark)}/warehouse").rstrip("/")


def run_warehouse(spark: SparkSession, warehouse: str | None = None) -> str:
    """``warehouse`` if given: its facts last, and the next job builds on them. Else a new one for this run alone."""
    return warehouse_root(spark, warehouse or f"{shared_dir(spark)}/warehouse/run-{uuid.uuid4().hex[:12]}")


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition: str | None = None) -> dict:
    """Write ``df`` as Parquet and return ``{'rows': n, 'columns': k}`` observed during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path, partitionBy=partition)
    counts = {"rows": obs.get["rows"], "columns": len(df.columns)}
    log.info("wrote %s: %d rows, %d columns", path, counts["rows"], counts["columns"])
    return counts


def empty_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make the table at ``path``, or leave it, with no rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def overwrite_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Replace table ``name`` with ``df``, report its counts and return the written table."""
    path = f"{warehouse}/{name}"
    write_counted(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)

