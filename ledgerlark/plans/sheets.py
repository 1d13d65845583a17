"""Loads of the income, balance and investment sheet exports into their facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import sheets as sh
from ledgerlark.operators.merge import MergeSpec
from ledgerlark.plans.merging import store_merge
from ledgerlark.schemas import BALANCE_COLUMNS, BALANCE_FACT, INCOME_COLUMNS, INCOME_FACT, SHEET_ROWS
from ledgerlark.sources.sinks import empty_table, log, overwrite_table, run_warehouse, write_counted
from ledgerlark.sources.tables import table_path
from ledgerlark.sources.versions import StoredFact

DEFAULT_RUN_DATE = "2027-01-01"


@dataclass(frozen=True)
class SheetLoad:
    """How one sheet is parsed and merged."""
    sheet: str           # value of the ``sheet`` column
    fact: str            # fact table name
    keys: tuple
    columns: tuple
    schema: object
    drop_blank_amount: bool

    def spec(self, load_id: str) -> MergeSpec:
        if self.sheet == "income":
            return sh.income_spec(load_id)
        return sh.balance_spec(load_id, self.sheet)


INCOME = SheetLoad("income", "income_fact", tuple(sh.INCOME_KEYS), tuple(INCOME_COLUMNS), INCOME_FACT, False)
BALANCES = SheetLoad("balances", "balance_fact", tuple(sh.BALANCE_KEYS), tuple(BALANCE_COLUMNS), BALANCE_FACT, True)
INVESTMENTS = SheetLoad("investments", "invest_fact", tuple(sh.BALANCE_KEYS), tuple(BALANCE_COLUMNS),
                        BALANCE_FACT, True)
LOADS = (INCOME, BALANCES, INVESTMENTS)


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHEET_ROWS).parquet(table_path(folder, "sheet_rows"))


def parsed(rows: DataFrame, load: SheetLoad) -> DataFrame:
    return sh.parse_sheet(rows, load.sheet, list(load.keys), load.drop_blank_amount)


def load_rows(rows: DataFrame, fact: StoredFact, load: SheetLoad, run_date: str) -> DataFrame:
    """Write the sheet's rejected rows, stage and merge the others, store what changes in the fact and empty the stage.

    Without a row for the sheet nothing is written and the fact is returned.
    """
    if rows.where(F.col("sheet") == load.sheet).isEmpty():
        log.info("%s: no rows, nothing written", load.sheet)
        return fact.read()
    checked = parsed(rows, load)
    write_counted(sh.rejects_of(checked), f"{fact.warehouse}/{load.fact}_rejects")
    stage = overwrite_table(sh.stage_of(checked, list(load.columns)), fact.warehouse, f"{load.fact}_stage")
    merged = store_merge(fact, stage, load.spec(f"{run_date}/{fact.next_version()}"), run_date)
    empty_table(fact.spark, f"{fact.warehouse}/{load.fact}_stage", stage.schema)
    return merged


def stored_sheet_fact(spark: SparkSession, folder: str, warehouse: str, load: SheetLoad) -> StoredFact:
    return StoredFact(spark, folder, warehouse, load.fact, load.schema)


def run_load(spark: SparkSession, folder: str, load: SheetLoad, run_date: str = DEFAULT_RUN_DATE,
             warehouse: str | None = None) -> DataFrame:
    """Load one sheet of the export. With a ``warehouse``, the fact is the one kept there."""
    fact = stored_sheet_fact(spark, folder, run_warehouse(spark, warehouse), load)
    return load_rows(read_sheet_rows(spark, folder), fact, load, run_date)


def load_income_sheet(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the income sheet into the income fact."""
    return run_load(spark, folder, INCOME, warehouse=warehouse)


def load_balance_sheet(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the balance snapshot sheet into the balance fact."""
    return run_load(spark, folder, BALANCES, warehouse=warehouse)


def load_invest_sheet(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the investment cash-flow sheet into the investment fact."""
    return run_load(spark, folder, INVESTMENTS, warehouse=warehouse)
