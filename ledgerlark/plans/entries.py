"""Jobs over the expense-entry and bulk-edit sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import edits as ed
from ledgerlark.operators import entries as en
from ledgerlark.operators.dimensions import broadcast_if_small, category_dimension
from ledgerlark.plans.categoriser import categorised
from ledgerlark.plans.expense_sync import stored_expenses
from ledgerlark.sources.sinks import log, overwrite_table, run_warehouse, write_counted
from ledgerlark.sources.tables import read_table
from ledgerlark.sources.versions import StoredFact, months_in

DEFAULT_EDIT_TIME = "2027-01-02 00:00:00"


def clean_bank_descriptions(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Clean every entry's bank description with the ordered rule lists and write it back beside its row."""
    cleaned = en.clean_descriptions(read_table(spark, folder, "entry_rows"), read_table(spark, folder, "cleaning_rules"))
    return overwrite_table(cleaned, run_warehouse(spark, warehouse), "entry_descriptions")


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required cells per group batch; a batch with any is refused."""
    return en.validate_batches(read_table(spark, folder, "entry_rows"))


def allocate_entry_shares(spark: SparkSession, folder: str) -> DataFrame:
    """What each member paid and owes per entry."""
    a = en.allocate(read_table(spark, folder, "entry_rows"), read_table(spark, folder, "members"))
    return a.select("row_id", "status", "paid_0", "paid_1", "owed_0", "owed_1")


def post(spark: SparkSession, folder: str, entries: DataFrame, outbox: str, shown: tuple[str, ...] = ()) -> DataFrame:
    """Write the documents of postable entries to ``outbox`` as JSON and every entry's outcome beside them; return the outcomes."""
    categories = category_dimension(read_table(spark, folder, "category_tree"))
    result = overwrite_table(en.post_documents(entries, read_table(spark, folder, "members"), categories, shown), outbox, "status")
    posted = result.where(F.col("status") == "ok").drop("status", *(name for name in shown if name != "description"))
    posted.write.mode("overwrite").json(f"{outbox}/documents")
    return result


def no_entries(entries: DataFrame) -> bool:
    if entries.where("date is not null").isEmpty():
        log.info("no entries: nothing written")
        return True
    return False


def post_entries(spark: SparkSession, folder: str, outbox: str | None = None) -> DataFrame:
    """Build expense documents from validated entries and write them with every entry's outcome.
    Without an entry nothing is written."""
    entries = read_table(spark, folder, "entry_rows")
    if no_entries(entries):
        return en.post_documents(entries, read_table(spark, folder, "members"), category_dimension(read_table(spark, folder, "category_tree")))
    return post(spark, folder, entries, outbox or f"{run_warehouse(spark)}/entry_outbox")


FILLED = ("description", "category", "category_source", "confidence")


def filled_entries(spark: SparkSession, folder: str, entries: DataFrame) -> DataFrame:
    """Dated entries whose blank descriptions and categories are filled in; given cells stay.

    A description comes from the bank's text by the cleaning rules, a category from past spending or the categoriser.
    What is joined by row has as many rows as the sheet, so it is never broadcast.
    """
    dated = entries.where("date is not null")
    cleaned = en.clean_descriptions(dated.where("description is null"), read_table(spark, folder, "cleaning_rules"))
    cleaned = cleaned.select("row_id", F.nullif("description", F.lit("")).alias("cleaned"))
    described = dated.join(cleaned.hint("merge"), "row_id", "left").withColumn("description", F.coalesce("description", "cleaned")).drop("cleaned")
    found = categorised(spark, folder, described.where("category is null")).select(
        "row_id", F.col("category").alias("found"), "confidence", F.col("source").alias("found_source"))
    source = F.when(F.col("category").isNotNull(), "sheet").otherwise(F.col("found_source"))
    return (described.join(found.hint("merge"), "row_id", "left").withColumn("category_source", source)
            .withColumn("category", F.coalesce("category", "found")).drop("found", "found_source"))


def import_bank_entries(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """From raw bank rows to posted documents: fill blank cells, check each group's batch, split costs and post.

    What was filled in is written back beside the entry rows as ``entry_cells``. Without an entry nothing is written.
    """
    entries, root = read_table(spark, folder, "entry_rows"), run_warehouse(spark, warehouse)
    if no_entries(entries):
        empty = entries.limit(0).withColumns({"category_source": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
        return en.post_documents(empty, read_table(spark, folder, "members"), category_dimension(read_table(spark, folder, "category_tree")), FILLED)
    cells = overwrite_table(filled_entries(spark, folder, entries).select("row_id", *FILLED), root, "entry_cells")
    ready = entries.drop("description", "category").join(cells.hint("merge"), "row_id")
    return post(spark, folder, ready, f"{root}/entry_outbox", FILLED)


def apply_bulk_edits(spark: SparkSession, folder: str, edit_time: str = DEFAULT_EDIT_TIME,
                     warehouse: str | None = None, fact: StoredFact | None = None) -> DataFrame:
    """Apply the edit sheet to the expense fact: write rejected rows with a reason, and the months of
    edited expenses as a new version. Without an edit row nothing is written and the fact is returned.

    A run of several jobs hands its ``fact`` from one to the next."""
    fact = fact or stored_expenses(spark, folder, run_warehouse(spark, warehouse))
    edits = read_table(spark, folder, "expense_edits")
    if edits.isEmpty():
        log.info("no edit rows: nothing written")
        return fact.read()
    named = overwrite_table(ed.named_expenses(edits, fact.read()), fact.warehouse, "expense_edit_targets")
    checked = ed.checked_edits(edits, named, category_dimension(read_table(spark, folder, "category_tree")))
    write_counted(checked.where(F.col("reject_reason").isNotNull()).select(
        "row_id", "exp_id", "reject_reason"), f"{fact.warehouse}/expense_edit_rejects")
    plan = overwrite_table(ed.edit_plan(checked.where(F.col("reject_reason").isNull())), fact.warehouse, "expense_edit_plan")
    months = months_in(named.join(broadcast_if_small(plan.select("exp_id")), "exp_id", "left_semi"), "date_dt")
    if months:
        fact.store(ed.apply_edits(fact.read(months), plan, read_table(spark, folder, "members"), edit_time), months)
    return fact.read()
