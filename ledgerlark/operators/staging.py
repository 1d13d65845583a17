"""Staged spending: live participant rows, tag overrides and base-currency amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.money import to_base
from ledgerlark.operators.dimensions import broadcast_if_small, join_month_rate

# Creation methods that move money between members rather than record spending.
NON_SPENDING_METHODS = ("debt_consolidation", "payment")
# A missing creation method is an entry made by the sheet uploader.
DEFAULT_METHOD = "python"

# Description tags that override the category name, first match wins:
# (tag, category name).  A tag matches as '.tag' or 'tag.' anywhere, any case.
CATEGORY_TAGS = (("hol", "Holiday"), ("asset", "Asset"), ("imm", "Immigration Costs"))
# Description tags that override the subcategory name, first match wins.
SUBCATEGORY_TAGS = (("pub", "Pub"), ("togo", "To go snack / drinks"), ("self", "Self Care"))


def live_spending(fact: DataFrame) -> Column:
    """Not soft-deleted, and not a payment or debt consolidation (null method counts as spending)."""
    method = F.coalesce(F.col("creation_method"), F.lit(DEFAULT_METHOD))
    return F.col("deleted_dt").isNull() & ~method.isin(*NON_SPENDING_METHODS)


def tag_override(desc: Column, tags, otherwise: Column) -> Column:
    """Ordered tag rules on the lower-cased description; ``otherwise`` when none matches."""
    low = F.lower(desc)
    expr = None
    for tag, value in tags:
        cond = low.contains(f".{tag}") | low.contains(f"{tag}.")
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(otherwise)


def stage_spending(fact: DataFrame, categories: DataFrame, rates: DataFrame) -> DataFrame:
    """Live expense participant rows enriched with category names and CAD amounts.

    ``categories`` is the flattened category dimension and ``rates`` the
    first-of-month rates (:func:`month_start_rates`).  Output keeps the fact's
    business date as ``date``; ``cat_name``/``subcat_name`` are the tag-overridden
    names and ``cat_name_old``/``subcat_name_old`` the originals.
    """
    live = fact.where(live_spending(fact))
    cats = broadcast_if_small(categories.select("subcat_id", "cat_id", F.col("cat_name").alias("dim_cat_name")))
    enriched = join_month_rate(live.join(cats, "subcat_id", "left"), "date_dt", "exp_currency", rates)
    return enriched.select(
        F.col("date_dt").alias("date"),
        "deleted_dt", "created_dt", "updated_dt",
        "exp_id", "group_id", "user_id", "cat_id",
        tag_override(F.col("exp_desc"), CATEGORY_TAGS, F.col("dim_cat_name")).alias("cat_name"),
        tag_override(F.col("exp_desc"), SUBCATEGORY_TAGS, F.col("subcat_name")).alias("subcat_name"),
        F.col("dim_cat_name").alias("cat_name_old"),
        F.col("subcat_name").alias("subcat_name_old"),
        "subcat_id", "exp_desc", "first_name", "last_name", "exp_currency",
        "exp_cost", "paid_share", "owed_share",
        to_base(F.col("exp_cost"), F.col("exp_currency"), F.col("rate")).alias("exp_cost_cad"),
        to_base(F.col("paid_share"), F.col("exp_currency"), F.col("rate")).alias("paid_share_cad"),
        to_base(F.col("owed_share"), F.col("exp_currency"), F.col("rate")).alias("owed_share_cad"),
        F.coalesce(F.col("creation_method"), F.lit(DEFAULT_METHOD)).alias("creation_method"),
    )
