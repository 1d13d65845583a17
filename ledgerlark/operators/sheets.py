"""Income, balance and investment sheet exports: parse, reject, and upsert rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_sheet_date
from ledgerlark.functions.money import parse_amount
from ledgerlark.operators.merge import MergeSpec, uuid_from
from ledgerlark.schemas import BALANCE_COLUMNS, INCOME_COLUMNS

INCOME_KEYS = ["group_id", "date_dt", "source", "category", "person"]
BALANCE_KEYS = ["group_id", "date_dt", "person", "source", "product"]


def income_spec(load_id: str, null_safe: bool = False) -> MergeSpec:
    """Income upsert: tracks amount, currency and process; inserts get an id made of ``load_id`` and row,
    so a retried load gives the same ids and the next load others."""
    tracked = ["amount", "currency", "process"]
    return MergeSpec(keys=INCOME_KEYS, tracked=tracked, updated=tracked, columns=INCOME_COLUMNS,
                     null_safe=null_safe, id_col="id",
                     new_id=lambda: uuid_from(F.lit("income"), F.col("s__row_id"), F.lit(load_id)))


def balance_spec(load_id: str, fact_name: str = "balances", null_safe: bool = False) -> MergeSpec:
    """Balance and investment upsert: tracks category, amount and currency; never writes process."""
    tracked = ["category", "amount", "currency"]
    return MergeSpec(keys=BALANCE_KEYS, tracked=tracked, updated=tracked, columns=BALANCE_COLUMNS,
                     null_safe=null_safe, id_col="id", insert_only_null=["process"],
                     new_id=lambda: uuid_from(F.lit(fact_name), F.col("s__row_id"), F.lit(load_id)))


def parse_sheet(rows: DataFrame, sheet: str, keys: list[str], drop_blank_amount: bool) -> DataFrame:
    """Parse one sheet's rows; add ``reject_reason`` (null for good rows).

    A non-null cell that fails to parse is ``bad_date`` or ``bad_amount``.  A
    fully non-null key held by more than one parsed row rejects all of them
    (``duplicate_key``): the load cannot tell which amount is right.
    """
    r = rows.where(F.col("sheet") == sheet)
    if drop_blank_amount:
        r = r.where(F.col("amount").isNotNull())
    r = r.withColumn("date_raw", F.col("date_dt")).withColumn("amount_raw", F.col("amount"))
    r = r.withColumn("date_dt", parse_sheet_date(F.col("date_raw"))).withColumn(
        "amount", parse_amount(F.col("amount_raw")))
    bad = (
        F.when(F.col("date_raw").isNotNull() & F.col("date_dt").isNull(), "bad_date")
        .when(F.col("amount_raw").isNotNull() & F.col("amount").isNull(), "bad_amount")
    )
    r = r.withColumn("reject_reason", bad)
    full_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = Window.partitionBy(*keys)
    dup = F.count(F.when(F.col("reject_reason").isNull(), 1)).over(per_key)
    return r.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(full_key & (dup > 1), "duplicate_key"),
    )


def stage_of(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows shaped like the fact (id and audit dates left null), plus row_id."""
    ok = parsed.where(F.col("reject_reason").isNull())
    cols = [F.col(c) if c in ok.columns and c not in ("id", "etl_insert_dt", "etl_update_dt")
            else F.lit(None).cast("date" if c.startswith("etl_") else "string").alias(c) for c in columns]
    return ok.select(*cols, "row_id")


def rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "row_id", "group_id", "sheet", F.col("date_raw").alias("date_dt"), "source", "product",
        "category", "person", F.col("amount_raw").alias("amount"), "currency", "reject_reason")
