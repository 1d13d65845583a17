"""Expense detail: member slot shares, per-expense totals, flags and report labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.money import MONEY
from ledgerlark.operators.dimensions import broadcast_if_small

# Category names that are not everyday spending.
NON_EVERYDAY_CATEGORIES = ("Holiday", "Asset", "Immigration Costs")


def duplicate_keys(stage: DataFrame) -> DataFrame:
    """(group_id, date, exp_cost) held by more than one distinct live expense.

    Each expense is taken once first, so an expense's participant rows count
    once; a null cost never matches.  Aggregation is partial per task before
    the shuffle, so a hot group spreads over its many (date, cost) keys.
    """
    ids = stage.where(F.col("exp_cost").isNotNull()).select("group_id", "date", "exp_cost", "exp_id").distinct()
    return (
        ids.groupBy("group_id", "date", "exp_cost")
        .agg(F.count("exp_id").alias("pd_count"), F.array_sort(F.collect_list("exp_id")).alias("exp_ids"))
        .where(F.col("pd_count") > 1)
    )


def expense_detail(stage: DataFrame, members: DataFrame) -> DataFrame:
    """One row per staged participant row with slot shares, expense totals and labels."""
    m = broadcast_if_small(members.select("user_id", "person", "slot"))
    rows = stage.join(m, "user_id", "left")
    zero = F.lit(0).cast(MONEY)

    def slot_share(share: str, slot: int):
        return F.when(F.col("slot") == slot, F.col(share)).otherwise(zero).cast(MONEY)

    rows = rows.select(
        "*",
        slot_share("paid_share", 0).alias("paid_0"),
        slot_share("paid_share", 1).alias("paid_1"),
        slot_share("owed_share", 0).alias("owed_0"),
        slot_share("owed_share", 1).alias("owed_1"),
    )
    per_exp = Window.partitionBy("exp_id")
    rows = rows.select("*", *[F.sum(c).over(per_exp).cast(MONEY).alias(f"ex_{c}")
                              for c in ("paid_0", "paid_1", "owed_0", "owed_1")])

    dups = duplicate_keys(stage).select("group_id", "date", "exp_cost", F.lit(1).alias("is_dup"))
    rows = rows.join(dups, ["group_id", "date", "exp_cost"], "left")

    hints = broadcast_if_small(
        members.groupBy("group_id").agg(
            F.max(F.when(F.col("slot") == 0, F.col("hint"))).alias("hint_0"),
            F.max(F.when(F.col("slot") == 1, F.col("hint"))).alias("hint_1"),
        )
    )
    rows = rows.join(hints, "group_id", "left")
    shared_hint = (
        F.when((F.col("ex_owed_0") > 0) & (F.col("ex_owed_1") > 0), F.lit("[S]"))
        .when(F.col("ex_owed_1") == 0, F.concat(F.lit("["), F.col("hint_0"), F.lit("]")))
        .when(F.col("ex_owed_0") == 0, F.concat(F.lit("["), F.col("hint_1"), F.lit("]")))
    )
    dup_count = F.coalesce(F.col("is_dup"), F.lit(0)).cast("int")
    return rows.select(
        "date", "exp_id", "group_id", "person", "user_id",
        "cat_name", "subcat_name", "cat_name_old", "subcat_name_old",
        "exp_desc", "creation_method", "exp_cost", "exp_currency",
        "paid_share", "owed_share",
        F.col("owed_share_cad").alias("amount"),
        "paid_0", "paid_1", "owed_0", "owed_1",
        "ex_paid_0", "ex_paid_1", "ex_owed_0", "ex_owed_1",
        F.when(F.col("cat_name").isin(*NON_EVERYDAY_CATEGORIES), 0).otherwise(1).cast("int").alias("daily_spending_flag"),
        dup_count.alias("dup_count"),
        shared_hint.alias("shared_hint"),
        F.concat(F.lit("..."), shared_hint, F.col("exp_id").cast("string"),
                 F.when(dup_count == 1, F.lit("[PD]")).otherwise(F.lit(""))).alias("report_desc"),
    )


def member_monthly_balances(stage: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and month: CAD paid, owed, net and the running net (who owes whom)."""
    m = broadcast_if_small(members.select("user_id", "person"))
    rows = stage.join(m, "user_id", "inner").withColumn("month_date", F.trunc(F.to_date("date"), "month"))
    monthly = rows.groupBy("group_id", "person", "month_date").agg(
        F.sum("paid_share_cad").alias("paid_cad"),
        F.sum("owed_share_cad").alias("owed_cad"),
    ).withColumn("net_cad", F.col("paid_cad") - F.col("owed_cad"))
    running = Window.partitionBy("group_id", "person").orderBy("month_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_net_cad", F.sum("net_cad").over(running))
