"""The expense document feed as a stream: micro-batches fill a change log, which is merged into the fact once.

No watermark and no time window: a late edit or soft delete of an expense of any age must still
land. Order of arrival does not matter, since the newest version of each key is merged. Each batch
has its own folder in the log, so a replayed batch overwrites and never repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.operators import documents as docs_op
from ledgerlark.plans.expense_sync import DEFAULT_RUN_DATE, merge_into_fact, stored_expenses
from ledgerlark.schemas import EXPENSE_DOC, EXPENSE_FACT
from ledgerlark.sources.sinks import run_warehouse
from ledgerlark.sources.tables import read_table, table_path
from ledgerlark.sources.versions import completed
from ledgerlark.streaming.log import feed_pattern, logged, stream_folder


def start(spark: SparkSession, feed: str, members: DataFrame, work: str, files_per_batch: int = 1, available_now: bool = True):
    """Start logging the document files under ``feed`` (a folder or glob) below ``work``; returns the ``StreamingQuery``."""
    docs = spark.readStream.schema(EXPENSE_DOC).option("maxFilesPerTrigger", files_per_batch).parquet(feed_pattern(feed))

    def stage(batch: DataFrame, batch_id: int) -> None:
        docs_op.stage_rows(batch, members).write.mode("overwrite").parquet(f"{work}/log/batch={batch_id}")

    writer = docs.writeStream.foreachBatch(stage).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def changes(spark: SparkSession, work: str) -> DataFrame:
    """The newest logged version of each key, as stage rows.

    They are kept as a state that covers the log up to some batch, so only batches that came since are read from the log.
    """
    state = completed(spark, f"{work}/state", "upto")
    batches = completed(spark, f"{work}/log", "batch")
    done = state[-1] if state else -1
    new = [number for number in batches if number > done]
    if new:
        newest = docs_op.newest_rows(logged(spark, f"{work}/log", EXPENSE_FACT, new).unionByName(state_upto(spark, work, done)))
        done = new[-1]
        newest.write.mode("overwrite").parquet(f"{work}/state/upto={done}")
    return state_upto(spark, work, done)


def state_upto(spark: SparkSession, work: str, batch: int) -> DataFrame:
    return spark.createDataFrame([], EXPENSE_FACT) if batch < 0 else spark.read.schema(EXPENSE_FACT).parquet(f"{work}/state/upto={batch}")


def stream_expense_changes(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                           work_dir: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Take in the documents that came since the last call and merge all changes seen so far into the expense fact.

    With a ``warehouse``, the fact is the one kept there, which the daily jobs use too.
    """
    work = work_dir or stream_folder(spark, folder, "expense-feed")
    start(spark, table_path(folder, "expense_docs"), read_table(spark, folder, "members"), work).awaitTermination()
    fact = stored_expenses(spark, folder, run_warehouse(spark, warehouse))
    return merge_into_fact(changes(spark, work), fact, run_date, written=True)
