"""Monthly series per group member: spending, spending groups, income, and the overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.money import to_base
from ledgerlark.operators.dimensions import broadcast_if_small, join_month_rate
from ledgerlark.operators.periods import MEASURES, period_measures

# Spending groups of the overview, in column order.
SPENDING_GROUPS = ("dining_out", "groceries", "other", "holiday")
# The six measures reported per spending group.
GROUP_MEASURES = ("ty", "ly", "ytd_ty", "ytd_ly", "3mnth_ty", "3mnth_ly")
SERIES_KEYS = ["group_id", "person"]


def spending_group(cat_name: Column, subcat_name_old: Column) -> Column:
    """Holiday by the overridden category, else dining out or groceries by the original subcategory."""
    return (
        F.when(cat_name == "Holiday", "holiday")
        .when(subcat_name_old == "Dining out", "dining_out")
        .when(subcat_name_old == "Groceries", "groceries")
        .otherwise("other")
    )


def scaffold(months: DataFrame, members: DataFrame) -> DataFrame:
    """Every member of a group for every month of that group's calendar (an equi-join on group)."""
    people = broadcast_if_small(members.select("group_id", "person"))
    return months.join(people, "group_id", "inner")


def _month_of(ts: str) -> Column:
    return F.trunc(F.to_date(F.col(ts)), "month").alias("month_date")


def expense_month_totals(stage: DataFrame, members: DataFrame) -> DataFrame:
    """Per (group, person, month): total CAD owed and each spending group's total, with row counts.

    One aggregation feeds both the total series and the four group series.
    """
    m = broadcast_if_small(members.select("user_id", "person"))
    rows = stage.join(m, "user_id", "inner").select(
        "group_id", "person", _month_of("date"), F.col("owed_share_cad").alias("amount"),
        spending_group(F.col("cat_name"), F.col("subcat_name_old")).alias("cat_group"),
    )
    aggs = [F.sum("amount").alias("expense"), F.count(F.lit(1)).alias("expense__n")]
    for g in SPENDING_GROUPS:
        hit = F.col("cat_group") == g
        aggs += [F.sum(F.when(hit, F.col("amount"))).alias(g), F.count(F.when(hit, 1)).alias(f"{g}__n")]
    return rows.groupBy("group_id", "person", "month_date").agg(*aggs)


def income_month_totals(income: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Per (group, person, month): income summed as recorded, or converted to CAD first when
    ``rates`` are given."""
    rows = income.where(F.col("date_dt").isNotNull() & F.col("person").isNotNull())
    if rates is None:
        amount = F.col("amount")
    else:
        rows = join_month_rate(rows, "date_dt", "currency", rates)
        amount = to_base(F.col("amount"), F.col("currency"), F.col("rate"))
    rows = rows.select("group_id", "person", _month_of("date_dt"), amount.alias("amount"))
    return rows.groupBy("group_id", "person", "month_date").agg(
        F.sum("amount").cast("double").alias("income"), F.count(F.lit(1)).alias("income__n"))


def fill_months(base: DataFrame, totals: DataFrame, values: list[str], zero_fill: bool) -> DataFrame:
    """Attach monthly totals to the scaffold.  An empty month stays null, or is 0 with
    ``zero_fill`` (a month whose rows all have null amounts stays null either way)."""
    j = base.join(totals, ["group_id", "person", "month_date"], "left")
    if not zero_fill:
        return j
    filled = {v: F.when(F.coalesce(F.col(f"{v}__n"), F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col(v)).alias(v)
              for v in values}
    return j.select(*[filled.get(c, F.col(c)) for c in j.columns])


def expense_name(value: str, measure: str) -> str:
    return f"expense_amount_{measure}"


def income_name(value: str, measure: str) -> str:
    return f"income_amount_{measure}"


def group_name(value: str, measure: str) -> str:
    return f"amount_{measure}_{value}"


def _overview_name(value: str, measure: str) -> str:
    if value == "expense":
        return expense_name(value, measure)
    if value == "income":
        return income_name(value, measure)
    return group_name(value, measure)


def monthly_series(months: DataFrame, members: DataFrame, totals: DataFrame, values: list[str],
                   zero_fill: bool = False) -> DataFrame:
    """Scaffold, fill and compute the eight period measures of each value column."""
    base = fill_months(scaffold(months, members), totals, values, zero_fill)
    return period_measures(base, SERIES_KEYS, values, _overview_name, keep=["year_month_report"])


def expense_columns() -> list[str]:
    return [expense_name("expense", m) for m in MEASURES]


def income_columns() -> list[str]:
    return [income_name("income", m) for m in MEASURES]


def group_columns() -> list[str]:
    return [group_name(g, m) for g in SPENDING_GROUPS for m in GROUP_MEASURES]


def overview(months: DataFrame, members: DataFrame, expense_totals: DataFrame, income_totals: DataFrame,
             savings: DataFrame, zero_fill: bool = False) -> DataFrame:
    """The monthly overview per member: income, spending, net savings, spending groups,
    balances carried from the last snapshot, last year's holiday total and savings estimates."""
    totals = expense_totals.join(income_totals, ["group_id", "person", "month_date"], "full")
    values = ["income", "expense", *SPENDING_GROUPS]
    s = monthly_series(months, members, totals, values, zero_fill)
    s = s.select("*", *[(F.col(f"income_amount_{m}") - F.col(f"expense_amount_{m}")).alias(f"net_savings_{m}")
                        for m in MEASURES])
    sv = savings.select(
        F.col("group_id").alias("sv_group_id"), F.col("person").alias("sv_person"),
        F.col("month_date").alias("sv_from"), F.col("month_date_to").alias("sv_to"), "total_savings_amount")
    # Equi-join on the member with the interval as a residual condition; a member's
    # non-empty intervals are disjoint, so at most one matches a month.
    s = s.join(
        sv,
        (s["group_id"] == sv["sv_group_id"]) & (s["person"] == sv["sv_person"])
        & (s["month_date"] >= sv["sv_from"]) & (s["month_date"] < sv["sv_to"]),
        "left",
    )
    by_year = Window.partitionBy(*SERIES_KEYS).orderBy("year_num").rangeBetween(-1, -1)
    running = Window.partitionBy(*SERIES_KEYS).orderBy("month_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    s = s.select("*", F.sum("amount_ty_holiday").over(by_year).alias("amount_ly_all_holiday"),
                 F.sum("net_savings_ty").over(running).alias("net_savings_rolling"))
    s = s.withColumn("total_savings_amount_est",
                     F.coalesce(F.col("total_savings_amount"), F.col("net_savings_rolling")))
    return s.select(
        "group_id", "person", "month_date", "year_month_report",
        F.col("total_savings_amount").cast("double").alias("total_savings_amount"),
        *income_columns(), *expense_columns(),
        *[f"net_savings_{m}" for m in MEASURES],
        *group_columns(),
        "amount_ly_all_holiday", "net_savings_rolling",
        F.col("total_savings_amount_est").cast("double").alias("total_savings_amount_est"),
    )
