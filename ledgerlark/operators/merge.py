"""Keyed upsert of a stage into a fact (MERGE semantics on plain Parquet).

Rules shared by every fact:

* keys match with ``=``, so a stage row with a null key part never matches and
  is always inserted; fact rows are never deleted;
* a matched fact row is rewritten when the optional version guard holds and a
  tracked column changed: by default only a pair of *non-null* values that
  differ counts, with ``null_safe=True`` a change to or from null counts too;
* an update copies the update columns and stamps ``etl_update_dt``; an insert
  stamps both audit dates (and a fresh id when the fact has one).

Two physical plans give the same rows.  When the stage is small (measured in
bytes) it is broadcast: the fact is scanned once for a broadcast left join and
once, key columns only, for a broadcast semi-join that finds matched keys, and
is never shuffled.  Otherwise the stage's keys are marked in a bit table of bounded
size, which is broadcast.  Fact rows whose bit isn't set match nothing and stay where
they are; only the others are shuffled and joined with the stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable, Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.dimensions import BROADCAST_BYTE_LIMIT, measured_bytes

S = "s__"  # prefix of stage columns after the join
# Words of 64 bits in the bit table of stage keys: at most some tens of MB, however large the stage is.
KEY_WORDS = 1 << 20


@dataclass
class MergeSpec:
    keys: list[str]
    tracked: list[str]                  # columns compared by the change test
    updated: list[str]                  # columns copied from the stage on update
    columns: list[str]                  # output column order (the fact schema)
    null_safe: bool = False
    # guard(fact_col, stage_col) -> Column; a matched row may update only where it holds
    guard: Optional[Callable[[Callable[[str], Column], Callable[[str], Column]], Column]] = None
    id_col: Optional[str] = None        # surrogate id column filled on insert
    new_id: Optional[Callable[[], Column]] = None
    insert_only_null: list[str] = field(default_factory=list)  # never written by the merge


def _changed(spec: MergeSpec, f, s) -> Column:
    tests = []
    for c in spec.tracked:
        if spec.null_safe:
            tests.append(~f(c).eqNullSafe(s(c)))
        else:
            tests.append(F.coalesce(f(c) != s(c), F.lit(False)))
    return reduce(lambda a, b: a | b, tests)


def _key_match(keys: list[str]) -> Column:
    """Equality on every key part; names are unique because stage columns are prefixed."""
    return reduce(lambda a, b: a & b, [F.col(k) == F.col(S + k) for k in keys])


def _prefixed(stage: DataFrame) -> DataFrame:
    return stage.select([F.col(c).alias(S + c) for c in stage.columns]).withColumn(S + "present", F.lit(True))


def split_by_keys(fact: DataFrame, stage: DataFrame, keys: list[str], words: int = KEY_WORDS) -> tuple[DataFrame, DataFrame]:
    """``fact`` in two parts: rows whose key may be in ``stage`` (all that are, and some others), and the rest.

    Every stage key sets one bit, chosen by its hash, in a table of ``words`` words.
    """
    hashed = F.xxhash64(*(F.col(k).try_cast(fact.schema[k].dataType) for k in keys))  # equal values of other types hash otherwise
    word = F.pmod(F.shiftright(hashed, 6), F.lit(words)).alias("key_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))
    marks = stage.groupBy(word).agg(F.bit_or(bit).alias("key_bits"))
    tested = fact.select("*", word).join(F.broadcast(marks), "key_word", "left")
    hit = F.coalesce(F.col("key_bits").bitwiseAND(bit) != 0, F.lit(False))
    return tested.where(hit).select(fact.columns), tested.where(~hit).select(fact.columns)


def merge_strategy(stage: DataFrame) -> str:
    """Which of the two plans suits the measured size of ``stage``."""
    return "broadcast" if measured_bytes(stage) <= BROADCAST_BYTE_LIMIT else "shuffle"


def merge_rows(fact: DataFrame, stage: DataFrame, spec: MergeSpec, run_date: str,
               strategy: str = "auto") -> DataFrame:
    """Return the merged fact with two extra columns: ``merge_action``, which is ``kept``, ``updated``
    (fact rows) or ``inserted`` (new rows), and ``date_before``, the ``date_dt`` that the row had (new rows: has)."""
    if strategy == "auto":
        strategy = merge_strategy(stage)
    run = F.lit(run_date).cast("date")
    s = _prefixed(stage)

    def f_col(c):
        return F.col(c)

    def s_col(c):
        return F.col(S + c)

    matched = F.col(S + "present").isNotNull()
    upd = matched & _changed(spec, f_col, s_col)
    if spec.guard is not None:
        upd = upd & F.coalesce(spec.guard(f_col, s_col), F.lit(False))

    def fact_side(j: DataFrame) -> DataFrame:
        out = []
        for c in spec.columns:
            if c in spec.updated:
                out.append(F.when(upd, s_col(c)).otherwise(f_col(c)).alias(c))
            elif c == "etl_update_dt":
                out.append(F.when(upd, run).otherwise(f_col(c)).alias(c))
            else:
                out.append(f_col(c).alias(c))
        return j.select(*out, F.when(upd, "updated").otherwise("kept").alias("merge_action"), f_col("date_dt").alias("date_before"))

    def insert_side(rows: DataFrame) -> DataFrame:
        out = []
        for c in spec.columns:
            if c in ("etl_insert_dt", "etl_update_dt"):
                out.append(run.alias(c))
            elif c == spec.id_col:
                out.append(spec.new_id().alias(c))
            elif c in spec.insert_only_null:
                out.append(F.lit(None).cast(rows.schema[S + c].dataType).alias(c))
            else:
                out.append(s_col(c).alias(c))
        return rows.select(*out, F.lit("inserted").alias("merge_action"), s_col("date_dt").alias("date_before"))

    if strategy == "broadcast":
        b = F.broadcast(s)
        kept = fact_side(fact.join(b, _key_match(spec.keys), "left"))
        fact_keys = fact.select(*spec.keys)
        hit = fact_keys.join(F.broadcast(s.select(*[S + k for k in spec.keys])),
                             _key_match(spec.keys), "left_semi").distinct()
        hit = hit.select([F.col(k).alias(S + k) for k in spec.keys]).withColumn("hit", F.lit(True))
        new = s.join(hit, [S + k for k in spec.keys], "left").where(F.col("hit").isNull())
        return kept.unionByName(insert_side(new))
    possible, others = split_by_keys(fact, stage, spec.keys)
    # neither side is small, whatever its files suggest, so none may be broadcast
    joined = fact_side(possible.join(s.hint("merge"), _key_match(spec.keys), "left"))
    new = s.join(possible.select(*spec.keys).hint("merge"), _key_match(spec.keys), "left_anti")
    untouched = others.select(*spec.columns, F.lit("kept").alias("merge_action"), F.col("date_dt").alias("date_before"))
    return joined.unionByName(untouched).unionByName(insert_side(new))


def merge_counts(merged: DataFrame, stage: DataFrame, keys: list[str]) -> DataFrame:
    """Per stage key action (inserted, updated, unchanged) with the fact rows rewritten."""
    acts = merged.where(F.col("merge_action") != "kept").select(*keys, "merge_action")
    tagged = acts.unionByName(stage.select(*keys, F.lit("stage").alias("merge_action")))
    is_upd = F.col("merge_action") == "updated"
    one = tagged.agg(
        F.count_if(F.col("merge_action") == "inserted").alias("ins"),
        F.count_distinct(F.when(is_upd, F.struct(*keys))).alias("upd"),
        F.count_if(is_upd).alias("upd_rows"),
        F.count_if(F.col("merge_action") == "stage").alias("total"),
    )
    none = F.lit(None).cast("bigint")
    rows = F.array(
        F.struct(F.lit("inserted").alias("action"), F.col("ins").alias("rows"), none.alias("fact_rows_updated")),
        F.struct(F.lit("updated").alias("action"), F.col("upd").alias("rows"), F.col("upd_rows").alias("fact_rows_updated")),
        F.struct(F.lit("unchanged").alias("action"), (F.col("total") - F.col("ins") - F.col("upd")).alias("rows"),
                 none.alias("fact_rows_updated")),
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


def uuid_from(*cols: Column) -> Column:
    """A UUID-shaped id derived from the given values, so re-running a load gives the same ids."""
    h = F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
