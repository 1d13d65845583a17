"""Expense documents from the expense service: flattening, version history, share checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_utc
from ledgerlark.functions.money import MONEY
from ledgerlark.operators.dimensions import broadcast_if_small
from ledgerlark.schemas import EXPENSE_BUSINESS, EXPENSE_COLUMNS, EXPENSE_KEYS


def updated_at(docs: DataFrame) -> Column:
    return parse_utc(F.col("updated_at"))


def change_window(docs: DataFrame, low, high) -> DataFrame:
    """Documents changed in ``[low, high)``; a null ``low`` takes every document.

    Times in the feed sort as text, so the range is compared as text and reaches the scan.
    """
    if low is None:
        return docs
    first, end = (f"{bound.replace(' ', 'T')}Z" for bound in (low, high))
    return docs.where((F.col("updated_at") >= first) & (F.col("updated_at") < end))


def newest_documents(docs: DataFrame) -> DataFrame:
    """The newest version of each document, once."""
    rest = [name for name in docs.columns if name not in ("id", "updated_at")]
    newest = docs.groupBy("id").agg(F.max("updated_at").alias("updated_at"), F.max_by(F.struct(*rest), "updated_at").alias("d"))
    return newest.select("id", "updated_at", "d.*").select(docs.columns)


def latest_dated(docs: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` documents with the latest business dates, whole, so that no participant is cut off; 0 means all."""
    return docs.orderBy(F.desc("date"), F.desc("id")).limit(limit) if limit else docs


def group_names(members: DataFrame) -> DataFrame:
    return members.groupBy("group_id").agg(F.min("group_name").alias("group_name"))


def flatten(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One expense-fact row per participant of each document (money as decimal(18,2))."""
    rows = docs.select("*", F.explode("users").alias("u"))
    rows = rows.join(broadcast_if_small(group_names(members)), "group_id", "left")
    return rows.select(
        F.col("id").alias("exp_id"),
        parse_utc(F.col("date")).alias("date_dt"),
        F.col("category.id").alias("subcat_id"),
        F.col("category.name").alias("subcat_name"),
        F.col("description").alias("exp_desc"),
        F.col("details").alias("exp_details"),
        "creation_method", "group_name", "group_id",
        F.col("cost").try_cast(MONEY).alias("exp_cost"),
        F.col("currency_code").alias("exp_currency"),
        F.col("u.id").alias("user_id"),
        F.col("u.first_name").alias("first_name"),
        F.col("u.last_name").alias("last_name"),
        F.col("u.net_balance").try_cast(MONEY).alias("net_balance"),
        F.col("u.paid_share").try_cast(MONEY).alias("paid_share"),
        F.col("u.owed_share").try_cast(MONEY).alias("owed_share"),
        parse_utc(F.col("deleted_at")).alias("deleted_dt"),
        parse_utc(F.col("created_at")).alias("created_dt"),
        parse_utc(F.col("updated_at")).alias("updated_dt"),
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep the newest version of each (exp_id, user_id).

    The maximum of a struct led by ``updated_dt`` picks the newest version and
    breaks any remaining tie deterministically; it aggregates partially per
    task before the shuffle.
    """
    rest = [c for c in EXPENSE_BUSINESS if c != "updated_dt"]
    best = F.max(F.struct("updated_dt", *rest)).alias("v")
    return rows.groupBy(*EXPENSE_KEYS).agg(best).select(*EXPENSE_KEYS, "v.*")


def stage_rows(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Flatten and de-duplicate documents into stage rows shaped like the fact (audit dates null)."""
    return newest_rows(flatten(docs, members))


def newest_rows(rows: DataFrame) -> DataFrame:
    """Stage rows of the newest version of each key; rows staged in parts can be put together with it."""
    st = latest_per_key(rows)
    return st.select(*[F.col(c) if c in st.columns else F.lit(None).cast("date").alias(c) for c in EXPENSE_COLUMNS])


def version_history(docs: DataFrame) -> DataFrame:
    """Every distinct (id, updated_at) with the interval during which it was current.

    Documents are hash-partitioned on id once; de-duplication and the
    per-expense window both reuse that partitioning.
    """
    d = docs.repartition("id").dropDuplicates(["id", "updated_at"])
    w = Window.partitionBy("exp_id").orderBy("updated_dt")
    v = d.select(
        F.col("id").alias("exp_id"),
        updated_at(d).alias("updated_dt"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
        F.col("cost").try_cast(MONEY).alias("exp_cost"),
        F.size("users").cast("int").alias("n_users"),
    )
    return v.select(
        "exp_id", "updated_dt",
        F.lead("updated_dt").over(w).alias("valid_to"),
        F.lead("updated_dt").over(w).isNull().alias("is_current"),
        "is_deleted", "exp_cost", "n_users",
        F.row_number().over(w).cast("int").alias("version_no"),
    )


def share_mismatches(docs: DataFrame) -> DataFrame:
    """Each expense whose current version's paid or owed shares do not add up to the cost."""
    cur = docs.groupBy("id").agg(
        F.max_by(F.struct("updated_at", "cost", "users", "deleted_at"), updated_at(docs)).alias("d"))
    zero = F.lit(0).cast(MONEY)

    def total(field: str) -> Column:
        return F.aggregate(
            F.col("d.users"), zero,
            lambda acc, u: (acc + F.coalesce(u[field].try_cast(MONEY), zero)).cast(MONEY))

    out = cur.select(
        F.col("id").alias("exp_id"),
        F.col("d.updated_at").alias("updated_at"),
        F.col("d.cost").try_cast(MONEY).alias("cost"),
        total("paid_share").alias("paid_total"),
        total("owed_share").alias("owed_total"),
        F.col("d.deleted_at").isNotNull().alias("is_deleted"),
        F.size("d.users").cast("int").alias("users"),
    )
    return out.where((F.col("paid_total") != F.col("cost")) | (F.col("owed_total") != F.col("cost")))
