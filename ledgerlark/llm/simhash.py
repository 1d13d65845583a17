"""Near-duplicate documents by SimHash, with chained segment budgets to find candidates.

A fingerprint has one bit per hash bit, set when more than half of the document's
shingle hashes have it. Documents are linked when their fingerprints differ in few bits.

Candidates come from budgets on a ring. Cut 64 bits into four segments; if two
fingerprints differ in at most three bits, then from some segment on, every chain of
``n`` consecutive segments differs in at most ``3 n / 4`` bits: none in the first, one in
the first two, two in the first three. So a pair shares the first segment of such a
chain and all but one bit of the second. Keys of 32 bits find these pairs, and longer
chains prune them before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlark.llm.components import connected_components
from ledgerlark.llm.tables import bounded, read, stored
from ledgerlark.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS, WIDTH = 4, 16
SEED = 42
#: Shingle hashes counted at a time, so that a very long text needs little memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of other than ASCII white space, with A-Z in lower case. A text of
    fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, BLOCK):
        stop = min(last, start + BLOCK)
        columns = [words[start + i:stop + i] for i in range(min(size, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in zip(*columns)),
                             dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint_column(column: str, size: int):
    @F.pandas_udf(LongType())
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, size) for text in batch], dtype="int64")

    return simhash(column)


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``fp`` that differ in at most ``max_bits`` bits.

    Of two fingerprints that differ in one bit of the second segment, the one without
    the bit proposes the pair, so a probe tries about nine keys a segment.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    # ring: the fingerprint turned so that the chain's first segment is lowest
    turned = F.expr(f"shiftrightunsigned(fp, at * {WIDTH}) | shiftleft(fp, 64 - at * {WIDTH})")
    key = lambda ring: (F.expr(f"{ring} & 4294967295") * SEGMENTS + F.col("at")).alias("key")
    starts = fingerprints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("at"))
    rings = starts.select("at", turned.alias("ring"))
    index = rings.select(key("ring"), F.col("ring").alias("other"), "at")
    tries = (rings.select("at", "ring", F.explode(F.sequence(F.lit(WIDTH), F.lit(2 * WIDTH))).alias("bit"))
             .filter(f"bit = {2 * WIDTH} or (shiftrightunsigned(ring, bit) & 1) = 0")
             .select("ring", F.expr(f"if(bit = {2 * WIDTH}, ring, ring | shiftleft(1L, bit))").alias("probe"), "at")
             .select("ring", key("probe")))
    budgets = [f"bit_count((ring ^ other) & {(1 << n * WIDTH) - 1}) <= {n * max_bits // SEGMENTS}" for n in (2, 3)]
    # far more rows than Spark expects of a table this small, so neither side may be broadcast
    matched = tries.hint("merge").join(index, "key").filter(" and ".join(["ring != other", *budgets, f"bit_count(ring ^ other) <= {max_bits}"]))
    back = lambda c: F.expr(f"shiftleft({c}, at * {WIDTH}) | shiftrightunsigned({c}, 64 - at * {WIDTH})")
    pair = matched.select(back("ring").alias("x"), back("other").alias("y"))
    return pair.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``text_hash``.

    ``component_id`` is the smallest id that can be reached over links, the document's
    own included. Texts without words share fingerprint 0 and are linked. Null ids are
    passed over when the smallest is taken; repeated rows get equal results; an empty
    table gives no rows.
    """
    shared_dir(documents.sparkSession)
    prints = stored(documents.select("doc_id", fingerprint_column("text", shingle_words).alias("fp"),
                                     F.xxhash64("text").alias("text_hash")), "fingerprints")
    # copies collapse here, before any pair is looked for
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")).checkpoint()
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits)).select(F.col("node").alias("fp"), "root")
    linked = distinct.join(roots.hint("merge"), "fp")
    smallest = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = linked.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    # there may be a fingerprint for every document: too many to pass through the driver for a broadcast
    classes = stored(distinct.join(groups.hint("merge"), "fp", "left")
                     .select("fp", F.coalesce("component_id", "least_id").alias("component_id")), "classes")
    return prints.join(classes.hint("merge"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all columns.

    Rows that repeat the kept id and text stay; where no row of a group has an id, all stay.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    copies = stored(found.filter("not (doc_id <=> component_id)")
                    .select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")).distinct(), "copies")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash"))
    return rows.join(bounded(copies), same, "left_anti").select("row.*")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents in ``folder``: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read(spark, folder, "documents")).drop("text_hash")
