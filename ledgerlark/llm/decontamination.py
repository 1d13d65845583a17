"""Find benchmark items inside documents, however long the documents are.

An item counts as contained when at least 80 % of its five-word shingles occur in the
document. Items are partitioned by size. In the partition of ``n`` shingles, a document
that contains an item lacks at most ``m = n - ceil(0.8 n)`` of them, so it must have one of
the item's ``m + 1`` smallest shingle hashes. These min-hash sketches find all candidates;
exact comparison of the shingles confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import bounded, read, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: str) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def windows(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """``size`` neighbouring elements from every position as structs; at the end some are null."""
    return F.arrays_zip(*(F.slice(words, i + 1, F.greatest(F.size(words), F.lit(0))).alias(f"w{i}") for i in range(size)))


def shingles(rows: DataFrame, keys: list[str], words: Column) -> DataFrame:
    """One row with the fields ``w0`` to ``w4`` for each shingle."""
    spread = rows.select(*keys, words.alias("words")).select(*keys, F.explode(windows(F.col("words"))).alias("w"))
    return spread.select(*keys, "w.*").filter(f"w{SHINGLE_WORDS - 1} is not null")


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and contained item.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``n_shared``, ``n_shingles``, ``containment``.
    An item of fewer than five words is compared as a whole: it matches documents that say just
    that, and none that only use its words. Null and empty texts match nothing. Repeated rows count once. Items with a null id are reported with it.
    """
    names = [f"w{i}" for i in range(SHINGLE_WORDS)]
    item_shingles = shingles(items.select("item_id", F.xxhash64("text").alias("item_hash"), "text").distinct(),
                             ["item_id", "item_hash"], words_of("text")).distinct()
    sized = item_shingles.groupBy("item_id", "item_hash").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_set(F.xxhash64(*(F.xxhash64(n) for n in names)))).alias("hashes"))
    needed = F.ceil(F.col("n") * CONTAINMENT)
    sketches = stored(sized.select(F.explode(F.slice("hashes", F.lit(1), (F.col("n") - needed + 1).cast("int"))).alias("hash")).distinct(),
                      "item-sketches")
    wanted = stored(item_shingles.join(sized.select("item_id", "item_hash", "n"), ["item_id", "item_hash"]), "item-shingles")

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hashed = F.transform(words_of("text"), lambda word: F.xxhash64(word))
    candidates = (shingles(texts, ["doc_id", "text_hash"], hashed).select("doc_id", "text_hash", F.xxhash64(*names).alias("hash"))
                  .join(bounded(sketches), "hash", "left_semi").select("doc_id", "text_hash").distinct())
    chosen = stored(candidates.select(F.col("doc_id").alias("c_id"), F.col("text_hash").alias("c_hash")), "candidates")
    same = F.col("doc_id").eqNullSafe(F.col("c_id")) & (F.col("text_hash") == F.col("c_hash"))
    confirmed = (shingles(texts.join(bounded(chosen), same, "left_semi"), ["doc_id", "text_hash"], words_of("text"))
                 .join(bounded(wanted), names)
                 .groupBy("doc_id", "text_hash", "item_id", "item_hash", "n", *names).agg(F.lit(1).alias("once"))
                 .groupBy("doc_id", "text_hash", "item_id", "item_hash").agg(F.count("*").alias("n_shared"), F.max("n").alias("n_shingles")))
    found = (confirmed.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
             .filter(F.col("containment") >= CONTAINMENT).drop("item_hash"))
    short = stored(items.select("item_id", words_of("text").alias("said")).filter(F.size("said").between(1, SHINGLE_WORDS - 1)).distinct(), "short-items")
    return found if short.isEmpty() else found.unionByName(equal_texts(texts, short))


def equal_texts(texts: DataFrame, short: DataFrame) -> DataFrame:
    """Documents that say no more and no less than a short item."""
    same = texts.withColumn("said", words_of("text")).join(bounded(short), "said").select("doc_id", "text_hash", "item_id").distinct()
    return same.select("*", F.lit(1).cast("long").alias("n_shared"), F.lit(1).cast("long").alias("n_shingles"), F.lit(1.0).alias("containment"))


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Null and empty texts stay, and repeated rows stay or go together. Without items all documents stay.
    """
    found = stored(contained_items(documents, items).select(F.col("doc_id").alias("c_id"), F.col("text_hash").alias("c_hash")).distinct(),
                   "contaminated")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("c_id")) & (F.col("text_hash") == F.col("c_hash"))
    return rows.join(bounded(found), same, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search every document in ``folder`` for every benchmark item."""
    return contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_hash")
