"""Sheet exports as a stream: micro-batches append raw rows to a log, which is then loaded once.

A key that comes twice is rejected, and the two rows can arrive in different batches, so rows are
parsed and merged only when all of them are there. The result equals the three batch loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.plans.sheets import DEFAULT_RUN_DATE, LOADS, load_rows, stored_sheet_fact
from ledgerlark.schemas import BALANCE_COLUMNS, SHEET_ROWS
from ledgerlark.sources.sinks import run_warehouse
from ledgerlark.sources.tables import table_path
from ledgerlark.streaming.log import feed_pattern, logged, stream_folder


def start(spark: SparkSession, feed: str, work: str, files_per_batch: int = 1, available_now: bool = True):
    """Start logging the sheet-row files under ``feed`` below ``work``; returns the ``StreamingQuery``."""
    rows = spark.readStream.schema(SHEET_ROWS).option("maxFilesPerTrigger", files_per_batch).parquet(feed_pattern(feed))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/log/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(keep).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def load_logged(spark: SparkSession, folder: str, work: str, run_date: str, warehouse: str) -> DataFrame:
    """Load all logged rows into the three facts; returns them in the balance layout, tagged by sheet."""
    rows, parts = logged(spark, f"{work}/log", SHEET_ROWS), []
    for load in LOADS:
        fact = load_rows(rows, stored_sheet_fact(spark, folder, warehouse, load), load, run_date)
        columns = [F.col(c) if c in fact.columns else F.lit(None).cast("string").alias(c) for c in BALANCE_COLUMNS]
        parts.append(fact.select(F.lit(load.sheet).alias("fact"), *columns))
    return reduce(DataFrame.unionByName, parts)


def stream_sheet_loads(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                       work_dir: str | None = None) -> DataFrame:
    """Take in the sheet rows that came since the last call and load all logged rows into the facts."""
    work = work_dir or stream_folder(spark, folder, "sheet-rows")
    start(spark, table_path(folder, "sheet_rows"), work).awaitTermination()
    return load_logged(spark, folder, work, run_date, run_warehouse(spark))
