"""Import of exported sheet files: settings on top say what a file holds, the table below them is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.plans.sheets import DEFAULT_RUN_DATE, LOADS, SheetLoad, load_rows, parsed, stored_sheet_fact
from ledgerlark.sources.grids import read_grid, settings, table_below
from ledgerlark.sources.sinks import overwrite_table, run_warehouse

SETTINGS_ROWS = (1, 5)
HEADER_ROW = 6
CELLS = ["date_dt", "source", "product", "category", "person", "amount", "currency", "process"]


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """All data rows of the files: ``group_id`` and ``sheet`` from the settings, ``row_no``, and the cells as text."""
    grid = read_grid(spark, path)
    held = settings(grid, *SETTINGS_ROWS).select(
        "path", F.col("settings")["group_id"].cast("long").alias("group_id"), F.col("settings")["sheet"].alias("sheet"))
    rows = table_below(grid, HEADER_ROW, CELLS).join(held, "path")
    return rows.select("group_id", "sheet", "row_no", *CELLS, F.concat_ws("/", "group_id", "row_no").alias("row_id"))


def outcomes(rows: DataFrame, load: SheetLoad, changes: DataFrame | None) -> DataFrame:
    """What the load did with each row of its sheet: dropped, rejected, inserted, updated or unchanged."""
    own = rows.where(F.col("sheet") == load.sheet)
    if changes is None:
        return own.limit(0).withColumn("outcome", F.lit(None).cast("string"))
    checked = parsed(own, load)
    done = changes.select(*(F.col(key).alias(f"{key}__done") for key in load.keys), "merge_action").distinct()
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(f"{key}__done")) for key in load.keys))
    outcome = F.when(F.col("reject_reason").isNotNull(), "rejected").otherwise(F.coalesce("merge_action", F.lit("unchanged")))
    known = checked.join(done, same, "left").select("row_id", outcome.alias("outcome"))
    return own.join(known, "row_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("dropped")))


def import_sheet_files(spark: SparkSession, folder: str, files: str, run_date: str = DEFAULT_RUN_DATE,
                       warehouse: str | None = None) -> DataFrame:
    """Load every sheet file under ``files`` into its fact and report each data row with its outcome.

    The facts start from ``folder``, or are those kept in ``warehouse``. A file without data rows changes nothing.
    """
    root = run_warehouse(spark, warehouse)
    rows = overwrite_table(read_sheet_files(spark, files), root, "sheet_file_rows")
    reports = []
    for load in LOADS:
        present = not rows.where(F.col("sheet") == load.sheet).isEmpty()
        fact = stored_sheet_fact(spark, folder, root, load)
        load_rows(rows, fact, load, run_date)
        reports.append(outcomes(rows, load, spark.read.parquet(f"{root}/{load.fact}_changes") if present else None))
    return reduce(DataFrame.unionByName, reports).select("group_id", "sheet", "row_no", *CELLS, "outcome")
