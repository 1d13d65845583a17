"""Bulk edits of the expense fact from the edit sheet: deletes, sparse patches, new costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.money import MONEY, parse_amount
from ledgerlark.operators.dimensions import broadcast_if_small
from ledgerlark.schemas import EXPENSE_COLUMNS

SHARE_CELLS = ("new_paid_0", "new_owed_0", "new_paid_1", "new_owed_1")


def named_expenses(edits: DataFrame, fact: DataFrame) -> DataFrame:
    """``exp_id`` and ``date_dt`` of the expenses in ``fact`` that edit rows name: all that checks need to know of the fact."""
    wanted = edits.select(F.trim(F.col("exp_id")).try_cast("bigint").alias("exp_id")).distinct()
    return fact.select("exp_id", "date_dt").join(broadcast_if_small(wanted), "exp_id", "left_semi").distinct()


def checked_edits(edits: DataFrame, fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Edit rows with parsed values and a ``reject_reason`` (null when usable).

    Rejected: an exp_id that is not an integer present in the fact, a new
    category that is not an exact label, a new cost that does not parse or
    comes without all four share cells parsing.
    """
    wanted = edits.select(F.trim(F.col("exp_id")).try_cast("bigint").alias("known_id")).distinct()
    ids = fact.select(F.col("exp_id").alias("known_id")).join(broadcast_if_small(wanted), "known_id", "left_semi").distinct()
    labels = broadcast_if_small(categories.select(
        F.col("cat_name_subcat_name").alias("new_cat"), F.col("subcat_id").alias("cat_subcat_id"),
        F.col("subcat_name").alias("cat_subcat_name")))
    e = edits.withColumn("edit_exp_id", F.trim(F.col("exp_id")).try_cast("bigint"))
    e = e.join(ids, e["edit_exp_id"] == ids["known_id"], "left").join(labels, "new_cat", "left")
    for c in ("new_cost", *SHARE_CELLS):
        e = e.withColumn(f"{c}_v", parse_amount(F.col(c)))
    shares_ok = F.lit(True)
    for c in SHARE_CELLS:
        shares_ok = shares_ok & F.col(f"{c}_v").isNotNull()
    reason = (
        F.when(F.col("known_id").isNull(), "unknown_expense")
        .when(F.col("new_cat").isNotNull() & F.col("cat_subcat_id").isNull(), "unknown_category")
        .when(F.col("new_cost").isNotNull() & F.col("new_cost_v").isNull(), "bad_cost")
        .when(F.col("new_cost").isNotNull() & ~shares_ok, "incomplete_shares")
    )
    return e.withColumn("reject_reason", reason)


def _last_given(value: Column, alias: str) -> Column:
    """The value of the latest row (by row_id) that sets it."""
    return F.max(F.when(value.isNotNull(), F.struct(F.col("row_id"), value.alias("v")))).alias(alias)


def edit_plan(accepted: DataFrame) -> DataFrame:
    """Fold accepted edit rows in row_id order into one change per expense."""
    is_del = F.col("delete_flag") == "yes"
    patch = F.when(~is_del | F.col("delete_flag").isNull(), F.lit(True))

    def given(c: str) -> Column:
        return F.when(patch, F.col(c))

    cost = F.when(patch & F.col("new_cost_v").isNotNull(), F.struct(
        F.col("new_cost_v").alias("cost"), *[F.col(f"{c}_v").alias(c) for c in SHARE_CELLS]))
    cat = F.when(patch & F.col("cat_subcat_id").isNotNull(),
                 F.struct(F.col("cat_subcat_id").alias("id"), F.col("cat_subcat_name").alias("name")))
    return accepted.groupBy(F.col("edit_exp_id").alias("exp_id")).agg(
        F.max(F.coalesce(is_del, F.lit(False))).alias("e_delete"),
        _last_given(given("new_desc"), "e_desc"),
        _last_given(given("new_details"), "e_details"),
        _last_given(given("new_currency"), "e_currency"),
        _last_given(cat, "e_cat"),
        _last_given(cost, "e_cost"),
    )


def apply_edits(fact: DataFrame, plan: DataFrame, members: DataFrame, edit_time: str) -> DataFrame:
    """Every fact row, with deletes and patches of its expense applied; no row added or removed."""
    when_ts = F.lit(edit_time).cast("timestamp_ntz")
    slots = broadcast_if_small(members.select("user_id", F.col("slot").alias("m_slot")))
    j = fact.join(broadcast_if_small(plan), "exp_id", "left").join(slots, "user_id", "left")
    cost = F.col("e_cost.v")
    has_cost = cost.isNotNull()
    new_paid = F.when(F.col("m_slot") == 0, cost["new_paid_0"]).when(F.col("m_slot") == 1, cost["new_paid_1"])
    new_owed = F.when(F.col("m_slot") == 0, cost["new_owed_0"]).when(F.col("m_slot") == 1, cost["new_owed_1"])
    paid = F.when(has_cost & new_paid.isNotNull(), new_paid).otherwise(F.col("paid_share")).cast(MONEY)
    owed = F.when(has_cost & new_owed.isNotNull(), new_owed).otherwise(F.col("owed_share")).cast(MONEY)
    deleted = F.coalesce(F.col("e_delete"), F.lit(False))
    changed = deleted | F.col("e_desc").isNotNull() | F.col("e_details").isNotNull() | \
        F.col("e_currency").isNotNull() | F.col("e_cat").isNotNull() | has_cost
    values = {
        "exp_desc": F.coalesce(F.col("e_desc.v"), F.col("exp_desc")),
        "exp_details": F.coalesce(F.col("e_details.v"), F.col("exp_details")),
        "exp_currency": F.coalesce(F.col("e_currency.v"), F.col("exp_currency")),
        "subcat_id": F.coalesce(F.col("e_cat.v.id"), F.col("subcat_id")),
        "subcat_name": F.when(F.col("e_cat").isNotNull(), F.col("e_cat.v.name")).otherwise(F.col("subcat_name")),
        "exp_cost": F.when(has_cost, cost["cost"]).otherwise(F.col("exp_cost")).cast(MONEY),
        "paid_share": paid,
        "owed_share": owed,
        "net_balance": F.when(has_cost & new_paid.isNotNull(), (paid - owed).cast(MONEY)).otherwise(F.col("net_balance")),
        "deleted_dt": F.when(deleted, when_ts).otherwise(F.col("deleted_dt")),
        "updated_dt": F.when(changed, when_ts).otherwise(F.col("updated_dt")),
    }
    return j.select(*[values[c].alias(c) if c in values else F.col(c) for c in EXPENSE_COLUMNS])
