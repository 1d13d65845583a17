"""The trie of shared conversation beginnings, built from whole conversations rather than turn by turn.

A node stands for the first turns of at least one conversation. Its key is the exclusive-or
of hashes of position, role and text of all its turns, so one running aggregate over each
conversation gives all its nodes. Equal conversations collapse into one weighted sequence
before anything else is counted; sequences that another one continues are taken out by an
anti-join, which leaves the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import stored
from ledgerlark.session import shared_dir


class Trie(NamedTuple):
    #: node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    nodes: DataFrame
    #: node, conv_id: which conversations end at which node
    ends: DataFrame


def hashes(*parts: str | Column) -> Column:
    """A 128-bit hash as two numbers."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def combined(values: str, window) -> Column:
    return F.struct(F.bit_xor(f"{values}.a").over(window).alias("a"), F.bit_xor(f"{values}.b").over(window).alias("b"))


def root_node() -> Column:
    """The key of no turns at all."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth``, its ``node``, the ``parent`` node, and the node of the whole conversation, ``seq``."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = turns.select("conv_id", "turn", hashes(role, text).alias("said"), F.octet_length(text).cast("long").alias("size"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.asc_nulls_first("turn"), "said")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = content.withColumn("depth", F.row_number().over(order)).withColumn("own", hashes("depth", "said"))
    nodes = own.select("conv_id", "depth", "size", "own", combined("own", upto).alias("node"), combined("own", whole).alias("seq"))
    parent = F.struct(*(F.col(f"node.{x}").bitwiseXOR(F.col(f"own.{x}")).alias(x) for x in "ab"))
    return nodes.select("conv_id", "seq", "depth", "node", parent.alias("parent"), "size")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Nodes for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; turns with one number follow in a fixed order of
    their content. A null role or text is an empty one, and turns without a ``conv_id`` form one
    conversation. ``conversations`` may name further ``conv_id``s, which have no turns and end at the root.

    ``conv_id`` of a node is its smallest member, ``n_convs`` its members, ``n_leaves`` the childless
    nodes below it or itself. ``saved_tokens`` is what storing the texts of the node and of all below it once
    saves, in bytes. The root has depth 0 and no parent. Without conversations there are no nodes.
    """
    shared_dir(turns.sparkSession)
    placed = stored(placed_turns(turns), "conversation-turns")
    ends = placed.filter("node = seq").select("node", "conv_id")
    # equal conversations collapse here
    steps = placed.groupBy("seq", "depth", "node", "parent", "size").agg(F.count("*").alias("weight"), F.min("conv_id").alias("least"))
    roots = steps.filter("depth = 1").select("seq", F.lit(0).alias("depth"), root_node().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
                                             F.lit(0).cast("long").alias("size"), "weight", "least")
    steps = steps.unionByName(roots)
    if conversations is not None:
        silent = (conversations.select("conv_id").distinct()
                  .join(turns.select(F.col("conv_id").alias("other")).distinct(), F.col("conv_id").eqNullSafe(F.col("other")), "left_anti"))
        silent = stored(silent.select(root_node().alias("node"), "conv_id"), "silent-conversations")
        ends = ends.unionByName(silent)
        steps = steps.unionByName(silent.groupBy(F.col("node").alias("seq"), "node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("least"))
                                  .select("*", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("size"),
                                          F.lit(None).cast("struct<a:long,b:long>").alias("parent")))
    steps = stored(steps, "conversation-steps")
    continued = steps.filter("parent is not null").select(F.col("parent").alias("seq")).distinct()
    leaves = steps.select("seq").distinct().join(continued, "seq", "left_anti").withColumn("leaf", F.lit(1))

    nodes = stored(steps.join(leaves, "seq", "left").groupBy("node", "depth", "parent", "size").agg(
        F.sum("weight").alias("n_convs"), F.min("least").alias("conv_id"), F.count("leaf").alias("n_leaves"), F.min("seq").alias("seq")),
        "conversation-nodes")
    # each node's saving is counted on one of its sequences, summed upwards along it, and then over the sequences of each node
    savings = nodes.select("seq", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")).filter("saved > 0")
    below = Window.partitionBy("seq").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = (steps.select("seq", "depth", "node").join(savings, ["seq", "depth"], "left")
             .select("node", F.sum("saved").over(below).alias("saved")).groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    result = nodes.join(saved, "node").join(children, "node", "left").join(parents, "parent", "left")
    return Trie(result.select("node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", none("n_children"),
                              "n_leaves", none("saved_tokens")), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids that end there: decimal, ascending, joined by commas.

    Ids are hashed as they stream past in order, so a node where very many end needs no more memory. Null ids are left out.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            a, b, ids = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
            for start, stop in zip(starts, [*starts[1:], len(a)]):
                key, part = (a[start], b[start]), ",".join(map(str, ids[start:stop].tolist()))
                if key == open_key:
                    state.update(b",")
                else:
                    if open_key is not None:
                        done.append((*open_key, state.hexdigest()))
                    open_key, state = key, hashlib.sha256()
                state.update(part.encode())
            yield rows(done)
        if open_key is not None:
            yield rows([(*open_key, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])

    ordered = ends.filter("conv_id is not null").select("node.*", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def trie_report(trie: Trie) -> DataFrame:
    """The nodes with a digest of the conversations that end at each."""
    nobody = hashlib.sha256().hexdigest()
    return (trie.nodes.join(end_digests(trie.ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nobody))))
