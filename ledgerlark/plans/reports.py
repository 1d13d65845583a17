"""Reporting jobs over the ledger tables in a folder.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlark.operators import balances as bal
from ledgerlark.operators import calendar as cal
from ledgerlark.operators import detail as det
from ledgerlark.operators import monthly as mon
from ledgerlark.operators.dimensions import category_dimension, month_start_rates
from ledgerlark.operators.returns import investment_returns as yearly_returns
from ledgerlark.operators.settlement import member_statement as statement_of
from ledgerlark.operators.settlement import settled_balances
from ledgerlark.operators.staging import stage_spending
from ledgerlark.sources.tables import read_table
from ledgerlark.sources.versions import StoredFact

STAGED_COLUMNS = [
    "date", "deleted_dt", "created_dt", "updated_dt", "exp_id", "group_id", "cat_id", "cat_name", "cat_name_new", "subcat_id",
    "subcat_name", "subcat_name_new", "exp_desc", "user_id", "first_name", "last_name", "exp_currency", "exp_cost", "paid_share",
    "owed_share", "exp_cost_cad", "paid_share_cad", "owed_share_cad", "creation_method",
]


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Live, tagged and converted expense participant rows."""
    return stage_spending(
        read_table(spark, folder, "expense_fact"),
        category_dimension(read_table(spark, folder, "category_tree")),
        month_start_rates(read_table(spark, folder, "fx_daily")),
    )


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cal.build_calendar(read_table(spark, folder, "expense_fact"))


def expense_detail(spark: SparkSession, folder: str) -> DataFrame:
    return det.expense_detail(staged(spark, folder), read_table(spark, folder, "members"))


def potential_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return det.duplicate_keys(staged(spark, folder))


def member_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    return det.member_monthly_balances(staged(spark, folder), read_table(spark, folder, "members"))


def balance_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return bal.balance_intervals(read_table(spark, folder, "balance_fact"))


def balances_in_base_currency(spark: SparkSession, folder: str) -> DataFrame:
    return bal.balances_in_base(
        bal.balance_intervals(read_table(spark, folder, "balance_fact")),
        month_start_rates(read_table(spark, folder, "fx_daily")),
    )


def monthly_savings(spark: SparkSession, folder: str) -> DataFrame:
    return bal.monthly_savings(balances_in_base_currency(spark, folder))


def _months(spark: SparkSession, folder: str) -> DataFrame:
    return cal.calendar_months(read_table(spark, folder, "expense_fact"))


def _income_series(spark: SparkSession, folder: str, convert: bool) -> DataFrame:
    rates = month_start_rates(read_table(spark, folder, "fx_daily")) if convert else None
    totals = mon.income_month_totals(read_table(spark, folder, "income_fact"), rates)
    s = mon.monthly_series(_months(spark, folder), read_table(spark, folder, "members"), totals, ["income"])
    return s.select("group_id", "person", "month_date", *mon.income_columns())


def monthly_income(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly income per member as recorded (unconverted), with the period measures."""
    return _income_series(spark, folder, convert=False)


def monthly_income_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly income per member converted to CAD before summing."""
    return _income_series(spark, folder, convert=True)


def _expense_totals(spark: SparkSession, folder: str) -> DataFrame:
    return mon.expense_month_totals(staged(spark, folder), read_table(spark, folder, "members"))


def monthly_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CAD spending per member with month, YTD, 3-month average and previous month, TY and LY."""
    s = mon.monthly_series(_months(spark, folder), read_table(spark, folder, "members"),
                           _expense_totals(spark, folder), ["expense"])
    return s.select("group_id", "person", "month_date", *mon.expense_columns())


def monthly_grouped_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly CAD spending per member in four spending groups, wide."""
    s = mon.monthly_series(_months(spark, folder), read_table(spark, folder, "members"),
                           _expense_totals(spark, folder), list(mon.SPENDING_GROUPS))
    return s.select("group_id", "person", "month_date", *mon.group_columns())


def spending_totals(spark: SparkSession, folder: str, spending: DataFrame) -> DataFrame:
    """Monthly totals of the given expense rows, with the dimensions in ``folder``."""
    rates = month_start_rates(read_table(spark, folder, "fx_daily"))
    rows = stage_spending(spending, category_dimension(read_table(spark, folder, "category_tree")), rates)
    return mon.expense_month_totals(rows, read_table(spark, folder, "members"))


def stored_totals(fact: StoredFact) -> DataFrame:
    """Monthly totals of a stored expense fact, kept beside it: only months changed since the last call are added up again.

    Members, categories and rates count as they are when a month is added up.
    """
    sums = [field for value in ("expense", *mon.SPENDING_GROUPS) for field in (f"{value} double", f"{value}__n long")]
    schema = StructType.fromDDL(", ".join(["group_id long", "person string", "month_date date", *sums]))
    totals = StoredFact(fact.spark, fact.warehouse, fact.warehouse, "expense_month_totals", schema, "month_date")
    # a version of the totals covers all versions of the fact with lower numbers
    done, now = totals.next_version() - 1, fact.next_version()
    if done < now:
        months = fact.changed_since(done) if done else None
        rows = spending_totals(fact.spark, fact.folder, fact.read(months))
        totals.store(rows, fact.months() if months is None else months, now)
    return totals.read()


def overview_of(spark: SparkSession, folder: str, spending: DataFrame, income: DataFrame, balances: DataFrame,
                zero_fill: bool = False, convert_income: bool = False, totals: DataFrame | None = None) -> DataFrame:
    """The monthly overview over the given facts, with the dimensions in ``folder``.

    ``totals`` are the monthly totals of ``spending``, if they are known already.
    """
    members = read_table(spark, folder, "members")
    rates = month_start_rates(read_table(spark, folder, "fx_daily"))
    return mon.overview(
        cal.calendar_months(spending), members, spending_totals(spark, folder, spending) if totals is None else totals,
        mon.income_month_totals(income, rates if convert_income else None),
        bal.monthly_savings(bal.balances_in_base(bal.balance_intervals(balances), rates)),
        zero_fill=zero_fill,
    )


def monthly_overview(spark: SparkSession, folder: str, zero_fill: bool = False,
                     convert_income: bool = False) -> DataFrame:
    """The flagship monthly overview per group member."""
    facts = (read_table(spark, folder, name) for name in ("expense_fact", "income_fact", "balance_fact"))
    return overview_of(spark, folder, *facts, zero_fill=zero_fill, convert_income=convert_income)


def monthly_overview_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """The overview with empty months counted as zero, so running savings never skip a month."""
    return monthly_overview(spark, folder, zero_fill=True)


def stage_expense_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that every report starts from, with the tree's names beside those that tags override."""
    renamed = {"cat_name": "cat_name_old", "cat_name_new": "cat_name", "subcat_name": "subcat_name_old", "subcat_name_new": "subcat_name"}
    return staged(spark, folder).select(*(F.col(renamed.get(name, name)).alias(name) for name in STAGED_COLUMNS))


def settle_up(spark: SparkSession, folder: str) -> DataFrame:
    """What each member is owed (positive) or owes right now, in each currency."""
    return settled_balances(read_table(spark, folder, "expense_fact"), read_table(spark, folder, "members"))


def account_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's change between two balances, split into money paid in or out and growth."""
    return bal.account_growth(read_table(spark, folder, "balance_fact"), read_table(spark, folder, "invest_fact"))


def member_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's live entries in order of date, with the running balance that ``settle_up`` ends on."""
    return statement_of(read_table(spark, folder, "expense_fact"), read_table(spark, folder, "members"))


def investment_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's yearly money-weighted return between its first and last balance."""
    return yearly_returns(read_table(spark, folder, "balance_fact"), read_table(spark, folder, "invest_fact"))
