"""Names typed in the sheets, and expenses of a group found by its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import documents as docs_op
from ledgerlark.operators.names import group_named, matched_names, typed_names
from ledgerlark.plans.expense_sync import read_documents
from ledgerlark.sources.tables import read_table


def match_sheet_names(spark: SparkSession, folder: str, group: str | None = None) -> DataFrame:
    """The member behind every name typed in the sheets; with ``group``, a group's name in any case, for that group alone."""
    members = read_table(spark, folder, "members")
    names = typed_names(read_table(spark, folder, "entry_rows"), read_table(spark, folder, "sheet_rows"))
    if group is not None:
        names = names.join(group_named(members, group), "group_id")
    return matched_names(names, members)


def extract_expenses(spark: SparkSession, folder: str, group: str | None = None, since: str | None = None,
                     before: str | None = None, limit: int = 0) -> DataFrame:
    """Participant rows of expenses dated from ``since`` up to, not including, ``before``, in their newest version.

    ``group`` is a group's name in any case. A ``limit`` keeps the latest expenses with all their participants; 0 keeps all.
    """
    members = read_table(spark, folder, "members")
    docs = docs_op.newest_documents(read_documents(spark, folder))
    if group is not None:
        docs = docs.join(group_named(members, group), "group_id")
    if since is not None:
        docs = docs.where(F.col("date") >= since)
    if before is not None:
        docs = docs.where(F.col("date") < before)
    return docs_op.flatten(docs_op.latest_dated(docs, limit), members)
