"""Finding members and groups by names as people type them: in any case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.dimensions import broadcast_if_small


def group_named(members: DataFrame, name: str) -> DataFrame:
    """``group_id`` of the group with this name, in any case; of several the one with the lowest id. Fails if there is none."""
    found = members.where(F.lower("group_name") == F.lower(F.lit(name))).agg(F.min("group_id").alias("found"))
    missing = F.raise_error(F.lit(f"no group is named {name!r}")).cast("long")
    return found.select(F.coalesce("found", missing).alias("group_id"))


def typed_names(entries: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every name in the sheets as typed, with the number of ``cells`` that hold it: by group and ``source``."""
    payer = F.when(F.col("who_paid") != "Both", F.col("who_paid"))
    sharer = F.when(F.col("share").startswith("Just "), F.substring("share", 6, 1 << 30))
    cells = (entries.select("group_id", F.lit("entry").alias("source"), F.explode(F.array(payer, sharer)).alias("name"))
             .unionByName(sheet_rows.select("group_id", F.lit("sheet").alias("source"), F.col("person").alias("name"))))
    return cells.where("name != ''").groupBy("group_id", "source", "name").agg(F.count("*").alias("cells"))


def matched_names(names: DataFrame, members: DataFrame) -> DataFrame:
    """The member of the same group behind each name: first names in entries, handles elsewhere; case doesn't matter.

    Of several the one in the lowest slot counts. ``exact`` tells whether the name is spelt just like the member's.
    """
    known = members.select("group_id", F.explode(F.array(
        F.struct(F.lit("entry").alias("source"), F.col("first_name").alias("spelt")),
        F.struct(F.lit("sheet").alias("source"), F.col("person").alias("spelt")))).alias("n"), "slot", "user_id")
    first = known.groupBy("group_id", "n.source", F.lower("n.spelt").alias("lowered")).agg(
        F.min(F.struct("slot", "user_id", "n.spelt")).alias("member"))
    found = names.withColumn("lowered", F.lower("name")).join(broadcast_if_small(first), ["group_id", "source", "lowered"], "left")
    return found.select("group_id", "source", "name", "member.user_id",
                        F.coalesce(F.col("member.spelt") == F.col("name"), F.lit(False)).alias("exact"), "cells")
