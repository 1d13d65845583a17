"""Dimension refresh jobs and source freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators.dimensions import category_dimension, monthly_rate_dimension
from ledgerlark.operators.quality import source_freshness as freshness
from ledgerlark.sources.sinks import overwrite_table, warehouse_root
from ledgerlark.sources.tables import read_table

# Clock used by the jobs unless a caller passes its own.
DEFAULT_AS_OF = "2027-01-01"


def refresh_categories(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Flatten the category tree and overwrite the category dimension table."""
    dim = category_dimension(read_table(spark, folder, "category_tree"))
    return overwrite_table(dim, warehouse_root(spark, warehouse), "dim_category")


def refresh_exchange_rates(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                           warehouse: str | None = None) -> DataFrame:
    """Build the monthly rate dimension up to the month before ``as_of`` and overwrite it."""
    dim = monthly_rate_dimension(read_table(spark, folder, "fx_daily"), as_of)
    return overwrite_table(dim, warehouse_root(spark, warehouse), "dim_exchange_rate")


def source_freshness(spark: SparkSession, folder: str, as_of: str = f"{DEFAULT_AS_OF} 00:00:00") -> DataFrame:
    """How stale each ledger source is at ``as_of``."""
    return freshness(
        {
            "expense_fact": read_table(spark, folder, "expense_fact").select(F.col("date_dt").alias("loaded")),
            "balance_fact": read_table(spark, folder, "balance_fact").select(F.col("date_dt").alias("loaded")),
            "income_fact": read_table(spark, folder, "income_fact").select(F.col("date_dt").alias("loaded")),
            "fx_daily": read_table(spark, folder, "fx_daily").select(
                F.col("date").cast("timestamp_ntz").alias("loaded")),
        },
        as_of,
        unchecked=("fx_daily",),
    )
