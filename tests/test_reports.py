import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlark.operators import calendar as cal
from ledgerlark.operators import monthly as mon
from ledgerlark.operators.detail import expense_detail
from ledgerlark.operators.dimensions import category_dimension, month_start_rates
from ledgerlark.operators.staging import stage_spending
from ledgerlark.schemas import EXPENSE_FACT

MEMBERS = "group_id long, user_id long, slot int, person string, first_name string, last_name string, hint string, group_name string"
TREE = "id long, name string, subcategories array<struct<id:long,name:string>>"


def members(spark):
    # Made-up household for the tests.
    return spark.createDataFrame([(1, 10, 0, "ann", "Ann", None, "A", "Home"),
                                  (1, 11, 1, "bo", "Bo", None, "B", "Home")], MEMBERS)


def tree(spark):
    return spark.createDataFrame([(1, "Food", [(11, "Dining out"), (12, "Groceries")]), (2, "Trips", [(21, "Other")])], TREE)


def fact_row(exp_id, date, user, owed, cost=None, desc="x", subcat=11, currency="CAD", deleted=None, method=None, paid=None):
    cost = owed if cost is None else cost
    paid = owed if paid is None else paid
    return (exp_id, date, subcat, "Dining out" if subcat == 11 else "Groceries", desc, None, method, "Home", 1,
            Decimal(str(cost)), currency, user, "n", None, Decimal(str(paid)) - Decimal(str(owed)),
            Decimal(str(paid)), Decimal(str(owed)), deleted, date, date, date.date(), date.date())


def no_rates(spark):
    return month_start_rates(spark.createDataFrame([], "date date, currency string, rate double"))


def test_stage_filters_tags_and_converts(spark):
    d = dt.datetime(2024, 1, 5, 12)
    rows = [fact_row(1, d, 10, 5, deleted=d), fact_row(2, d, 10, 5, method="payment"),
            fact_row(3, d, 10, 5, desc="beer .pub .hol"), fact_row(4, d, 10, 50, currency="GBP"),
            fact_row(5, d, 10, 50, currency="USD")]
    fx = spark.createDataFrame([(dt.date(2024, 1, 1), "GBP", 0.5), (dt.date(2024, 1, 1), "GBP", 0.5)],
                               "date date, currency string, rate double")
    st = stage_spending(spark.createDataFrame(rows, EXPENSE_FACT), category_dimension(tree(spark)),
                        month_start_rates(fx))
    got = {r["exp_id"]: r for r in st.collect()}
    assert set(got) == {3, 4, 5}
    assert got[3]["creation_method"] == "python"
    assert (got[3]["cat_name"], got[3]["subcat_name"], got[3]["cat_name_old"]) == ("Holiday", "Pub", "Food")
    assert got[4]["owed_share_cad"] == 100.0 and got[5]["owed_share_cad"] is None


def test_detail_hints_and_duplicates(spark):
    d = dt.datetime(2024, 1, 5, 12)
    rows = [fact_row(7, d, 10, 5, cost=10), fact_row(7, d, 11, 5, cost=10),
            fact_row(8, d, 10, 5, cost=10), fact_row(8, d, 11, 5, cost=10),
            fact_row(9, d, 10, -5, cost=-10), fact_row(9, d, 11, -5, cost=-10),
            fact_row(6, d, 10, 3, cost=3)]
    st = stage_spending(spark.createDataFrame(rows, EXPENSE_FACT), category_dimension(tree(spark)), no_rates(spark))
    got = {(r["exp_id"], r["user_id"]): r for r in expense_detail(st, members(spark)).collect()}
    assert got[(7, 10)]["report_desc"] == "...[S]7[PD]" and got[(8, 11)]["report_desc"] == "...[S]8[PD]"
    assert got[(9, 10)]["shared_hint"] is None and got[(9, 10)]["report_desc"] is None
    assert got[(6, 10)]["shared_hint"] == "[A]" and got[(6, 10)]["dup_count"] == 0
    assert got[(7, 10)]["ex_owed_1"] == Decimal("5.00") and got[(7, 10)]["owed_1"] == Decimal("0.00")


def series(spark, months_values, start=dt.date(2022, 1, 1), n=None):
    """A one-person calendar of ``n`` months with the given monthly expense totals (None = no row)."""
    n = n or len(months_values)
    months = spark.createDataFrame(
        [(1, (start.replace(year=start.year + (start.month - 1 + i) // 12, month=(start.month - 1 + i) % 12 + 1)),
          i + 1) for i in range(n)], "group_id long, month_date date, month_index int")
    months = months.select("group_id", "month_date", "month_index", F.year("month_date").alias("year_num"),
                           F.add_months("month_date", -12).alias("month_date_ly"), F.lit("m").alias("year_month_report"))
    vals = [(1, "ann", months_values[i][0], float(months_values[i][1]), 1)
            for i in range(len(months_values)) if months_values[i][1] is not None]
    totals = spark.createDataFrame(vals, "group_id long, person string, month_date date, expense double, expense__n long")
    people = spark.createDataFrame([(1, "ann")], "group_id long, person string")
    return months, people, totals


def test_period_measures_hand_worked(spark):
    vals = [(dt.date(2022, 1, 1), 30), (dt.date(2022, 2, 1), None), (dt.date(2022, 3, 1), 60)]
    months, people, totals = series(spark, vals, n=13)
    out = {r["month_date"]: r for r in mon.monthly_series(months, people, totals, ["expense"]).collect()}
    jan, feb, mar = (out[dt.date(2022, m, 1)] for m in (1, 2, 3))
    assert [jan["expense_amount_ty"], feb["expense_amount_ty"], mar["expense_amount_ty"]] == [30, None, 60]
    assert [jan["expense_amount_ytd_ty"], feb["expense_amount_ytd_ty"], mar["expense_amount_ytd_ty"]] == [30, 30, 90]
    assert [jan["expense_amount_3mnth_ty"], feb["expense_amount_3mnth_ty"], mar["expense_amount_3mnth_ty"]] == [10, 10, 30]
    assert [jan["expense_amount_prev_mnth_ty"], feb["expense_amount_prev_mnth_ty"], mar["expense_amount_prev_mnth_ty"]] == [None, 30, None]
    nxt = out[dt.date(2023, 1, 1)]
    assert nxt["expense_amount_ly"] == 30 and nxt["expense_amount_ytd_ty"] is None
    zero = {r["month_date"]: r for r in mon.monthly_series(months, people, totals, ["expense"], zero_fill=True).collect()}
    assert zero[dt.date(2022, 2, 1)]["expense_amount_ty"] == 0 and zero[dt.date(2022, 2, 1)]["expense_amount_prev_mnth_ty"] == 30


def test_calendar_labels(spark):
    rows = [fact_row(1, dt.datetime(2024, 1, 30), 10, 1, deleted=dt.datetime(2024, 2, 1)),
            fact_row(2, dt.datetime(2024, 3, 2), 10, 1, method="payment")]
    c = cal.build_calendar(spark.createDataFrame(rows, EXPENSE_FACT))
    got = {r["date"]: r for r in c.collect()}
    assert len(got) == 33
    assert got[dt.date(2024, 1, 30)]["year_month_report"] == "2024 Jan"
    assert got[dt.date(2024, 2, 29)]["year_month_report"] == "Last Month"
    assert got[dt.date(2024, 2, 29)]["date_ly"] == dt.date(2023, 2, 28)
    assert got[dt.date(2024, 3, 2)]["year_month_report"] == "This Month" and got[dt.date(2024, 3, 2)]["month_index"] == 3


def test_net_and_running_savings(spark):
    months, people, _ = series(spark, [], n=3)
    days = [dt.date(2022, m, 1) for m in (1, 2, 3)]
    exp = spark.createDataFrame([(1, "ann", d, float(v), 1) for d, v in zip(days, (30, 20, 60))],
                                "group_id long, person string, month_date date, expense double, expense__n long")
    for g in mon.SPENDING_GROUPS:
        exp = exp.withColumn(g, F.lit(None).cast("double")).withColumn(f"{g}__n", F.lit(0).cast("long"))
    inc = spark.createDataFrame([(1, "ann", days[0], 100.0, 1), (1, "ann", days[2], 100.0, 1)],
                                "group_id long, person string, month_date date, income double, income__n long")
    sv = spark.createDataFrame([], "group_id long, person string, month_date date, month_date_to date, total_savings_amount double")
    out = sorted(mon.overview(months, people, exp, inc, sv).collect(), key=lambda r: r["month_date"])
    assert [r["net_savings_ty"] for r in out] == [70, None, 40]
    assert [r["net_savings_rolling"] for r in out] == [70, 70, 110]
    assert [r["total_savings_amount_est"] for r in out] == [70, 70, 110]
    zero = sorted(mon.overview(months, people, exp, inc, sv, zero_fill=True).collect(), key=lambda r: r["month_date"])
    assert [r["net_savings_ty"] for r in zero] == [70, -20, 40]
    assert [r["net_savings_rolling"] for r in zero] == [70, 50, 90]
    assert [r["amount_ty_holiday"] for r in zero] == [0, 0, 0]


def test_last_years_holiday_total(spark):
    months, people, _ = series(spark, [], n=24)
    rows = [(1, "ann", dt.date(2022, 3, 1), 100.0), (1, "ann", dt.date(2022, 8, 1), 200.0)]
    exp = spark.createDataFrame(rows, "group_id long, person string, month_date date, holiday double")
    exp = exp.select("*", F.lit(1).cast("long").alias("holiday__n"), F.col("holiday").alias("expense"),
                     F.lit(1).cast("long").alias("expense__n"))
    for g in ("dining_out", "groceries", "other"):
        exp = exp.withColumn(g, F.lit(None).cast("double")).withColumn(f"{g}__n", F.lit(0).cast("long"))
    inc = spark.createDataFrame([], "group_id long, person string, month_date date, income double, income__n long")
    sv = spark.createDataFrame([], "group_id long, person string, month_date date, month_date_to date, total_savings_amount double")
    out = {r["month_date"]: r["amount_ly_all_holiday"] for r in mon.overview(months, people, exp, inc, sv).collect()}
    assert all(out[dt.date(2023, m, 1)] == 300 for m in range(1, 13))
    assert all(out[dt.date(2022, m, 1)] is None for m in range(1, 13))
