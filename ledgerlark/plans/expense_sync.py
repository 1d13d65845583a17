"""Expense fact maintenance: incremental sync from the document feed, merge counts, history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import documents as docs_op
from ledgerlark.operators.merge import MergeSpec, merge_counts, merge_rows
from ledgerlark.plans.merging import store_merge
from ledgerlark.schemas import EXPENSE_BUSINESS, EXPENSE_COLUMNS, EXPENSE_DOC, EXPENSE_FACT, EXPENSE_KEYS
from ledgerlark.sources.sinks import empty_table, run_warehouse, write_counted
from ledgerlark.sources.tables import read_table, table_path
from ledgerlark.sources.versions import StoredFact

DEFAULT_RUN_DATE = "2027-01-01"
# Documents changed up to this many days before the fact's newest change are pulled again.
LOOKBACK_DAYS = 7


def expense_spec(null_safe: bool = False) -> MergeSpec:
    """Upsert rules of the expense fact: key (exp_id, user_id), 18 business columns,
    and a version guard so an older document never overwrites a newer row."""
    return MergeSpec(
        keys=EXPENSE_KEYS, tracked=EXPENSE_BUSINESS, updated=EXPENSE_BUSINESS, columns=EXPENSE_COLUMNS,
        null_safe=null_safe, guard=lambda f, s: s("updated_dt") >= f("updated_dt"),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document feed, read with its declared nested schema."""
    return spark.read.schema(EXPENSE_DOC).parquet(table_path(folder, "expense_docs"))


def sync_window(fact: DataFrame, run_date: str):
    """``[date(max updated_dt) - 7 days, run_date + 1 day)``; ``(None, None)`` for an empty fact."""
    hwm = fact.agg(F.max("updated_dt").alias("m")).first()["m"]
    if hwm is None:
        return None, None
    low = dt.datetime.combine(hwm.date() - dt.timedelta(days=LOOKBACK_DAYS), dt.time())
    high = dt.datetime.combine(dt.date.fromisoformat(run_date) + dt.timedelta(days=1), dt.time())
    return low.isoformat(sep=" "), high.isoformat(sep=" ")


def windowed_stage(spark: SparkSession, folder: str, fact: DataFrame, run_date: str) -> DataFrame:
    low, high = sync_window(fact, run_date)
    docs = docs_op.change_window(read_documents(spark, folder), low, high)
    return docs_op.stage_rows(docs, read_table(spark, folder, "members"))


def stored_expenses(spark: SparkSession, folder: str, warehouse: str) -> StoredFact:
    return StoredFact(spark, folder, warehouse, "expense_fact", EXPENSE_FACT)


def merge_into_fact(rows: DataFrame, fact: StoredFact, run_date: str, null_safe: bool = False, written: bool = False) -> DataFrame:
    """Stage ``rows``, merge them into ``fact``, store the months that change and empty the stage.

    Rows that are read from a ``written`` table are merged from there and not copied to the stage.
    """
    stage = f"{fact.warehouse}/expense_stage"
    if not written:
        write_counted(rows, stage)
        rows = fact.spark.read.parquet(stage)
    merged = store_merge(fact, rows, expense_spec(null_safe), run_date)
    empty_table(fact.spark, stage, EXPENSE_FACT)
    return merged


def sync_expense_changes(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                         null_safe: bool = False, warehouse: str | None = None, fact: StoredFact | None = None) -> DataFrame:
    """Incremental expense sync: merge the documents changed lately into the expense fact.

    With a ``warehouse``, the fact is the one kept there, so daily runs build on each other.
    A run of several jobs hands its ``fact`` from one to the next.
    """
    fact = fact or stored_expenses(spark, folder, run_warehouse(spark, warehouse))
    return merge_into_fact(windowed_stage(spark, folder, fact.read(), run_date), fact, run_date, null_safe)


def quarters(docs: DataFrame) -> list[tuple[str, str]]:
    """First days of each quarter and of the next one, from the earliest document's to the latest's."""
    first, last = docs.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return []
    count = lambda day: 4 * int(day[:4]) + (int(day[5:7]) - 1) // 3
    start = lambda quarter: f"{quarter // 4:04}-{quarter % 4 * 3 + 1:02}-01"
    return [(start(q), start(q + 1)) for q in range(count(first), count(last) + 1)]


def expense_backfill(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, warehouse: str | None = None) -> DataFrame:
    """Reload the expense fact from every document, staged by quarter of business date.

    Versions of one expense can lie in different quarters, so the newest is chosen over all of them.
    One pass over the documents loads all quarters, each as a part of the stage.
    """
    fact = stored_expenses(spark, folder, run_warehouse(spark, warehouse))
    docs, members = read_documents(spark, folder), read_table(spark, folder, "members")
    stage = f"{fact.warehouse}/expense_backfill_stage"
    empty_table(spark, stage, EXPENSE_FACT)
    spans = quarters(docs)
    if spans:
        dated = docs.where((F.col("date") >= spans[0][0]) & (F.col("date") < spans[-1][1]))
        newest = docs_op.stage_rows(dated, members)
        write_counted(newest.withColumn("quarter", F.trunc("date_dt", "quarter")), stage, partition="quarter")
    merged = merge_into_fact(spark.read.parquet(stage).select(EXPENSE_COLUMNS), fact, run_date, written=True)
    empty_table(spark, stage, EXPENSE_FACT)
    return merged


def sync_expense_changes_null_safe(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE,
                                   warehouse: str | None = None) -> DataFrame:
    """As :func:`sync_expense_changes`, but a change to or from null also rewrites a row."""
    return sync_expense_changes(spark, folder, run_date, null_safe=True, warehouse=warehouse)


def expense_merge_counts(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    fact = read_table(spark, folder, "expense_fact")
    staged = f"{run_warehouse(spark)}/expense_stage"
    write_counted(windowed_stage(spark, folder, fact, run_date), staged)
    stage = spark.read.parquet(staged)
    return merge_counts(merge_rows(fact, stage, expense_spec(), run_date), stage, EXPENSE_KEYS)


def expense_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return docs_op.version_history(read_documents(spark, folder))


def share_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    return docs_op.share_mismatches(read_documents(spark, folder))
