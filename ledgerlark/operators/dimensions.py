"""Small dimensions: category labels, monthly exchange rates, members.

Dimensions are joined to fact rows.  A dimension is broadcast only after its
row count has been checked against a bound; above the bound the join falls
back to a shuffle join, so a dimension that grows with the data never blows up
executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import month_start

# Largest estimate (bytes of compressed files) of a side broadcast without measuring it.
BROADCAST_ESTIMATE_LIMIT = 8 * 1024 * 1024
# Largest measured size (bytes) of a broadcast side.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``, from the compressed files that it reads."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return 1 << 62


def measured_bytes(df: DataFrame) -> int:
    """Size of all rows in memory: 16 bytes a value, and the text of strings. One aggregate, nothing collected."""
    nested = {name for name, kind in df.dtypes if kind.startswith(("array", "map", "struct"))}
    texts = [F.coalesce(F.octet_length(F.to_json(F.struct(name)) if name in nested else F.col(name)), F.lit(0))
             for name, kind in df.dtypes if name in nested or kind == "string"]
    row = sum(texts, F.lit(16 * (len(df.columns) + 1)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast when ``df`` is small, else leave the join to a shuffle.

    The optimizer's size estimate is checked first (free); when it is too large
    to decide, the rows are measured.
    """
    if estimated_bytes(df) <= BROADCAST_ESTIMATE_LIMIT or measured_bytes(df) <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df)
    return df


def category_dimension(tree: DataFrame) -> DataFrame:
    """Flatten the two-level category tree: one row per subcategory with its display label.

    A category without subcategories yields no row.  The label is
    ``'<category>: <subcategory>'`` with text kept exactly.
    """
    sub = tree.select(
        F.col("id").alias("cat_id"),
        F.col("name").alias("cat_name"),
        F.explode("subcategories").alias("sub"),
    )
    return sub.select(
        "cat_id",
        "cat_name",
        F.col("sub.id").alias("subcat_id"),
        F.col("sub.name").alias("subcat_name"),
        F.concat(F.col("cat_name"), F.lit(": "), F.col("sub.name")).alias("cat_name_subcat_name"),
    )


def month_start_rates(fx_daily: DataFrame) -> DataFrame:
    """Rates dated on the first day of a month, one row per (currency, month).

    Repeated identical daily rows collapse.  Size is bounded by currencies x
    months, independent of the fact tables.
    """
    return (
        fx_daily.where(F.dayofmonth("date") == 1)
        .groupBy(F.col("currency").alias("rate_currency"), F.col("date").alias("rate_month"))
        .agg(F.max("rate").alias("rate"))
    )


def join_month_rate(df: DataFrame, ts_col: str, currency_col: str, rates: DataFrame) -> DataFrame:
    """Left-join the first-of-month rate for each row's currency and month (exact month, no as-of)."""
    r = broadcast_if_small(rates)
    return df.join(
        r,
        (F.col(currency_col) == r["rate_currency"]) & (month_start(F.col(ts_col)) == r["rate_month"]),
        "left",
    ).drop("rate_currency", "rate_month")


def monthly_rate_dimension(fx_daily: DataFrame, as_of: str, first_month: str = "2020-01-01") -> DataFrame:
    """Monthly rate dimension: each currency x month start from ``first_month`` to the
    month containing ``as_of`` minus one day; the rate dated exactly that day, else null."""
    grid = fx_daily.select("currency").distinct().select(
        F.explode(
            F.sequence(
                F.lit(first_month).cast("date"),
                F.trunc(F.date_sub(F.lit(as_of).cast("date"), 1), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("date"),
        "currency",
    )
    rates = fx_daily.groupBy("date", "currency").agg(F.max("rate").alias("rate"))
    return grid.join(rates, ["date", "currency"], "left").select("date", "currency", "rate")
