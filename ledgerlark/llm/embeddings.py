"""Near-duplicate embeddings by comparing 8-bit vectors in tiles and only doubtful ones in full precision.

Every vector is scaled to length one and rounded to 8-bit steps of its own size; the length
of what rounding took away bounds how far any product with the vector can be off. Rounded
vectors travel in tiles, and each pair of tiles is multiplied as two matrices that give upper
bounds of all cosines. Rows of a tile pair that may reach the threshold are multiplied
again in double precision, which alone decides.

All distinct vectors are compared with each other, so the work grows with the square of
their number; what is shuffled is the rounded vectors times the number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.components import connected_components
from ledgerlark.llm.tables import read, stored
from ledgerlark.session import shared_dir

THRESHOLD = 0.95
#: Vectors in a tile, about; a task holds two tiles.
TILE = 16_384
#: Rows of a tile multiplied at a time.
STRIP = 256
PAIR = ["one", "two"]


def squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))


def with_key(embeddings: DataFrame) -> DataFrame:
    """Add ``norm`` and ``key``, a 128-bit hash that copies share; both are null where a vector can't be compared."""
    norm = F.sqrt(squared_length(F.col("embedding")))
    usable = (norm > 0) & (norm < float("inf"))  # false or null if any component is null or not finite
    return (embeddings.select("vec_id", "embedding", F.when(usable, norm).alias("norm"))
            .withColumn("key", F.when(F.col("norm").isNotNull(), F.struct(
                F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))))


def quantised(vectors: DataFrame) -> DataFrame:
    """Replace ``embedding`` by ``codes`` (8 bits a component), their ``step`` and the length of the rounding ``error``."""
    unit = vectors.withColumn("unit", F.transform("embedding", lambda x: x.cast("double") / F.col("norm")))
    stepped = unit.withColumn("step", F.array_max(F.transform("unit", F.abs)) / 127)
    coded = stepped.withColumn("codes", F.transform("unit", lambda x: F.rint(x / F.col("step")).cast("tinyint")))
    rest = F.zip_with("unit", "codes", lambda x, code: x - code * F.col("step"))
    return coded.withColumn("error", F.sqrt(squared_length(rest))).drop("embedding", "norm", "unit")


def tile_pairs(classes: DataFrame, tiles: int) -> DataFrame:
    """Each row of ``classes`` once for every pair of tiles that its tile is part of. Sizes of vectors have their own tiles."""
    placed = classes.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles)))
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")
    pairs = placed.select("*", F.size("codes").alias("size"), other)
    return (pairs.withColumn("one", F.least("tile", "other")).withColumn("two", F.greatest("tile", "other")).drop("other")
            .repartition(max(8, tiles * (tiles + 1)), "size", *PAIR))


def matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Row numbers of the two tiles of a pair, and whether they are the same tile."""
    one, two, tile = (table[name].to_numpy() for name in (*PAIR, "tile"))
    return np.flatnonzero(tile == one), np.flatnonzero(tile == two), bool(one[0] == two[0])


def strips(rows: int, columns: int, same: bool) -> Iterator[tuple[slice, np.ndarray]]:
    """Slices of rows and, for a tile with itself, which columns come after each row."""
    for start in range(0, rows, STRIP):
        strip = slice(start, min(rows, start + STRIP))
        yield strip, np.arange(columns) > np.arange(strip.start, strip.stop)[:, None] if same else np.True_


def possible(table: pa.Table, threshold: float) -> np.ndarray:
    """Rows of a pair of tiles that may have a partner in the other tile.

    With rounded vectors x, y and errors d, e a cosine is at most x.y + d (1 + e) + e. Two
    more components make the product give this bound at once; single precision adds a little.
    """
    rounded = matrix(table["codes"], np.float32) * table["step"].to_numpy().astype(np.float32)[:, None]
    error = (table["error"].to_numpy() + rounded.shape[1] * 2.0 ** -21).astype(np.float32)[:, None]
    first, second, same = sides(table)
    one = np.hstack([rounded, error, np.ones_like(error)])[first]
    two = np.hstack([rounded, 1 + error, error])[second].T.copy()
    found = np.zeros(len(table), dtype=bool)
    for strip, after in strips(len(first), len(second), same):
        near = (one[strip] @ two >= threshold) & after
        if near.any():
            found[first[strip][near.any(axis=1)]] = True
            found[second[near.any(axis=0)]] = True
    return found


def link(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a pair of tiles: vectors linked to it in the other tile, and the first row it is connected with."""
    vectors, norms, copies = matrix(table["embedding"], np.float64), table["norm"].to_numpy(), table["copies"].to_numpy()
    first, second, same = sides(table)
    one, two = vectors[first], vectors[second].T.copy()
    counts, top = np.zeros(len(table), dtype=np.int64), np.arange(len(table))
    for strip, after in strips(len(first), len(second), same):
        near = (one[strip] @ two / (norms[first[strip], None] * norms[second]) >= threshold) & after
        for at in np.flatnonzero(near.any(axis=1)):
            row, partners = first[strip][at], second[near[at]]
            counts[row] += copies[partners].sum()
            counts[partners] += copies[row]
            tops = np.unique(np.append(top[partners], top[row]))
            if len(tops) > 1:
                top[np.isin(top, tops)] = tops[0]
    return counts, top


def linked_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked when their cosine is at least ``threshold``. ``n_links`` counts the
    other rows linked directly; ``component_id`` is the smallest id that can be reached; the row that has
    it is kept. Vectors that are null, empty, zero, or hold a null or non-finite component,
    and vectors of different sizes, have no links. Repeated rows are linked; null ids are
    passed over when the smallest is taken. An empty table gives no rows.
    """
    shared_dir(embeddings.sparkSession)
    keyed = with_key(embeddings)
    vectors = keyed.filter("key is not null")
    classes = stored(quantised(vectors).groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.first(F.struct("codes", "step", "error")).alias("q"))
        .select("key", "least_id", "copies", "q.*"), "embedding-classes")
    tiles = max(1, math.ceil(classes.count() / tile))

    def find(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(possible(table, threshold))).select(["key", "size", "tile", *PAIR])

    rows = tile_pairs(classes.select("key", "codes", "step", "error"), tiles)
    doubtful = stored(rows.groupBy("size", *PAIR).applyInArrow(
        find, "key struct<a:long,b:long>, size int, tile long, one long, two long"), "doubtful-embeddings")

    def decide(table: pa.Table) -> pa.Table:
        counts, top = link(table, threshold)
        return pa.table({"key": table["key"], "n": counts, "top": table["key"].take(pa.array(top))})

    exact = (vectors.select("key", "embedding", "norm").join(doubtful.select("key").distinct(), "key", "left_semi")
             .dropDuplicates(["key"]).join(classes.select("key", "copies"), "key"))
    found = stored(doubtful.join(exact, "key").groupBy("size", *PAIR).applyInArrow(
        decide, "key struct<a:long,b:long>, n long, top struct<a:long,b:long>"), "embedding-links")

    roots = connected_components(found.select("key", "top")).select(F.col("node").alias("key"), "root")
    grouped = (classes.select("key", "least_id", "copies").join(found.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
               .join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    smallest = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    result = grouped.join(smallest, "root").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (keyed.select("vec_id", "key").join(result, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link the embeddings in ``folder`` whose cosine is 0.95 or more."""
    return linked_vectors(read(spark, folder, "embeddings"))
