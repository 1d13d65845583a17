"""Who has to pay whom: open balances of group members, and what late changes do to past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.dates import month_start
from ledgerlark.functions.money import MONEY
from ledgerlark.operators.dimensions import broadcast_if_small
from ledgerlark.operators.staging import NON_SPENDING_METHODS

#: Smaller changes of an amount are rounding.
CENT_HALF = 0.005
#: Rows of a statement that one task sorts, about.
TASK_ROWS = 500_000


def people(members: DataFrame) -> DataFrame:
    return broadcast_if_small(members.select("user_id", "person").distinct())


def live_rows(fact: DataFrame) -> DataFrame:
    """The rows of the newest version of each expense, unless it is deleted."""
    newest = F.max("updated_dt").over(Window.partitionBy("exp_id"))
    return fact.withColumn("newest", newest).where((F.col("updated_dt") == F.col("newest")) & F.col("deleted_dt").isNull())


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over more tasks than the session's setting where ``count`` rows need them."""
    tasks = -(-count // TASK_ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


#: Rows equal in these are copies of one.
SHARE = ["exp_id", "user_id", "group_id", "exp_currency", "creation_method", "paid_share", "owed_share"]


def settled_balances(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net amounts per member and currency, from the newest live version of each expense; copies of a row count once."""
    rows = live_rows(fact).select(*SHARE).distinct()
    is_payment = F.coalesce(F.col("creation_method").isin(*NON_SPENDING_METHODS), F.lit(False))

    def net(which: Column) -> Column:
        return F.sum(F.when(which, F.col("paid_share") - F.col("owed_share")).otherwise(0)).cast(MONEY)

    totals = rows.groupBy("group_id", "user_id", "exp_currency").agg(
        net(~is_payment).alias("spending_net"), net(is_payment).alias("payment_net"))
    return totals.join(people(members), "user_id", "left").select(
        "group_id", "user_id", "person", "exp_currency", "spending_net", "payment_net",
        (F.col("spending_net") + F.col("payment_net")).cast(MONEY).alias("balance"))


def member_statement(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's entries in order of date with the running balance, by group and currency.

    Months are added up first and lines numbered within them, so no task has to hold a member's whole history.
    The number of tasks grows with the fact, so that what one of them sorts doesn't.
    """
    count = fact.count()
    shares = live_rows(spread(fact, count, "exp_id")).groupBy(*SHARE).agg(F.min("date_dt").alias("date_dt"), F.min("exp_desc").alias("exp_desc"))
    account = ["group_id", "user_id", "exp_currency"]
    lines = shares.groupBy(*account, "exp_id").agg(
        F.min("date_dt").alias("date_dt"), F.min("exp_desc").alias("exp_desc"), F.sum("paid_share").alias("paid"), F.sum("owed_share").alias("owed"))
    lines = lines.withColumns({"net": F.col("paid") - F.col("owed"), "month": month_start(F.col("date_dt"))})
    key = F.struct(*account, "month").alias("key")  # equal where the same parts are null
    earlier = Window.partitionBy(*account).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = lines.groupBy(*account, "month").agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net")).select(
        key,
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"), F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("net_before"))
    upto = Window.partitionBy("key").orderBy("date_dt", "exp_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = spread(lines.select("*", key), count, "key")
    numbered = dealt.withColumns({"line": F.count(F.lit(1)).over(upto), "sum": F.sum("net").over(upto)}).join(months.hint("merge"), "key")
    return numbered.join(people(members), "user_id", "left").select(
        "group_id", "user_id", "person", "exp_currency", (F.col("line") + F.col("lines_before")).alias("line_no"), "date_dt", "exp_id", "exp_desc",
        F.col("paid").cast(MONEY).alias("paid"), F.col("owed").cast(MONEY).alias("owed"), (F.col("sum") + F.col("net_before")).cast(MONEY).alias("balance"))


def restated_months(before: DataFrame, after: DataFrame, members: DataFrame) -> DataFrame:
    """Months in which an expense weighs more or less in ``after`` than in ``before`` (staged rows), per member."""
    def owed(rows: DataFrame, side: str) -> DataFrame:
        amount = F.coalesce("owed_share_cad", F.lit(0.0))
        return rows.select("group_id", "user_id", "exp_id", month_start(F.col("date")).alias("month_date"),
                           *((amount if name == side else F.lit(0.0)).alias(name) for name in ("before", "after")))

    both = owed(before, "before").unionByName(owed(after, "after")).join(people(members), "user_id")
    by_expense = both.groupBy("group_id", "person", "month_date", "exp_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    changed = F.count_if(F.abs(F.col("after") - F.col("before")) >= CENT_HALF)
    return by_expense.groupBy("group_id", "person", "month_date").agg(
        changed.alias("changed_count"), F.sum("before").alias("amount_before"), F.sum("after").alias("amount_after"),
    ).where("changed_count > 0").withColumn("change", F.col("amount_after") - F.col("amount_before"))
