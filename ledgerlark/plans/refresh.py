"""The daily run over lasting tables, and what it changes in months already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.operators import settlement
from ledgerlark.operators.dimensions import category_dimension, month_start_rates
from ledgerlark.operators.staging import stage_spending
from ledgerlark.plans.entries import DEFAULT_EDIT_TIME, apply_bulk_edits
from ledgerlark.plans.expense_sync import DEFAULT_RUN_DATE, stored_expenses, sync_expense_changes
from ledgerlark.plans.reports import overview_of, stored_totals
from ledgerlark.plans.sheets import BALANCES, INCOME, INVESTMENTS, run_load
from ledgerlark.sources.sinks import run_warehouse
from ledgerlark.sources.tables import read_table


def daily_refresh(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE, edit_time: str = DEFAULT_EDIT_TIME,
                  warehouse: str | None = None) -> DataFrame:
    """Sync, apply bulk edits, sync again, load the three sheets, and report the overview from the stored facts.

    Each step works on the facts as the steps before it left them in the warehouse. The overview adds up
    only months that have changed since the last refresh there.
    """
    root = run_warehouse(spark, warehouse)
    expenses = stored_expenses(spark, folder, root)
    sync_expense_changes(spark, folder, run_date, fact=expenses)
    apply_bulk_edits(spark, folder, edit_time, fact=expenses)
    spending = sync_expense_changes(spark, folder, run_date, fact=expenses)
    income, balances, _ = (run_load(spark, folder, load, run_date, root) for load in (INCOME, BALANCES, INVESTMENTS))
    return overview_of(spark, folder, spending, income, balances, totals=stored_totals(expenses))


def restated_months(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Months whose spending the incremental sync changes, per member, with the amounts before and after."""
    categories = category_dimension(read_table(spark, folder, "category_tree"))
    rates = month_start_rates(read_table(spark, folder, "fx_daily"))
    facts = read_table(spark, folder, "expense_fact"), sync_expense_changes(spark, folder, run_date)
    before, after = (stage_spending(fact, categories, rates) for fact in facts)
    return settlement.restated_months(before, after, read_table(spark, folder, "members"))
