"""Questions asked as SQL text or SQL files over the tables of a folder."""

from __future__ import annotations

from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.plans.reports import stage_expense_rows
from ledgerlark.sources.tables import read_table

#: Relations that questions can name beside the tables of a folder.
DERIVED = {"stage_expense_rows": stage_expense_rows}
SAVED = Path(__file__).parent / "saved"


def ask(spark: SparkSession, folder: str, question: str | Path, **arguments) -> DataFrame:
    """Run SQL text, or a file with it, with named arguments.

    ``{name}`` stands for a table of ``folder`` or a relation in ``DERIVED``, and ``:name`` for an argument.
    Arguments are bound as values, so they can't change the statement.
    """
    text = question.read_text() if isinstance(question, Path) else question
    names = {name for _, name, _, _ in Formatter().parse(text) if name}
    tables = {name: DERIVED[name](spark, folder) if name in DERIVED else read_table(spark, folder, name) for name in names}
    return spark.sql(text, args=arguments, **tables)


def category_breakdown(spark: SparkSession, folder: str, year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """Each member's yearly spending by category and subcategory, with subtotals."""
    return ask(spark, folder, SAVED / "category_breakdown.sql", year_from=year_from, year_to=year_to)
