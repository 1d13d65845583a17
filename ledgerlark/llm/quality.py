"""Quality rules whose thresholds adapt to each language and source.

Every document is measured (words, symbols, repeated lines and phrases, punctuation,
capitals). Fixed rules reject documents that are too short or mostly repetition. All
other limits come from the corpus: the measures of each language and source are
summarised in mergeable quantile sketches, and a document is rejected when a measure
lies far outside the upper quartile of its own group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlark.llm.tables import bounded, null_safe_key, read, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation", "n_capitals",
            "n_stutters")
WHITESPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8

#: Share of a document's words -> smallest spread that counts as ordinary variation.
ADAPTIVE = {"symbols": 0.10, "punctuation": 0.15, "capitals": 0.20, "dup_lines": 0.02, "stutters": 0.10}
FENCE = 3.0
#: Ratio between neighbouring sketch bins: quantiles are right within 2 %.
GAMMA = 1.04
OFFSET = 1e-3
#: A group's quartiles weigh as its documents, those of its language as this many, and so on up to the corpus.
PRIOR = 20


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a ``size``-word window found at least twice in the text."""
    if len(words) <= size:
        return 0
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    twice = np.zeros(len(windows), dtype=bool)
    for at, window in enumerate(windows):
        first = seen.setdefault(window, at)
        if first != at:
            twice[first] = twice[at] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + size, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text has no words."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - len(data.translate(None, WHITESPACE))
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data),
            repeated_words(words), len(data) - len(data.translate(None, PUNCTUATION)),
            len(data) - len(data.translate(None, CAPITALS)), sum(map(eq, words, words[1:])))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure_text(text) for text in batch], columns=MEASURES, dtype="int64")


#: Filters on a deterministic function are copied below it, which would measure every text several times.
measure = measure.asNondeterministic()


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the fixed verdict, the group keys and the shares that adaptive limits apply to.

    ``measured`` has the struct ``m`` and the group columns ``lang`` and ``source``.
    """
    words = F.greatest(F.col("m.n_words"), F.lit(1))
    return measured.select(
        "*", null_safe_key("lang").alias("lang_key"), null_safe_key("source").alias("source_key"),
        ((F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))).alias("base_failed"),
        F.struct((F.col("m.n_symbols") / words).alias("symbols"), (F.col("m.n_punctuation") / words).alias("punctuation"),
                 (F.col("m.n_capitals") / words).alias("capitals"),
                 (F.col("m.n_dup_lines") / words).alias("dup_lines"), (F.col("m.n_stutters") / words).alias("stutters")).alias("shares"))


def sketches(shares: DataFrame) -> DataFrame:
    """Quantile sketches as counts by logarithmic bin, one set per language, source and measure.

    Two sketches merge by adding their counts, so partial sketches are built before
    the shuffle, and the result doesn't depend on the order of rows.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"),
                                         F.floor(F.log(F.col(f"shares.{name}") + OFFSET) / math.log(GAMMA)).alias("bin"))
                                for name in ADAPTIVE)))
    return (shares.filter(~F.col("base_failed")).select("lang_key", "source_key", pairs.alias("p"))
            .groupBy("lang_key", "source_key", "p.measure", "p.bin").agg(F.count("*").alias("n")))


def quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Documents and quartiles of every measure for each value of ``keys``, from merged sketches."""
    merged = sketch.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    ranked = merged.select("*", F.sum("n").over(group.orderBy("bin")).alias("upto"), F.sum("n").over(group).alias("total"))
    value = F.greatest(F.pow(F.lit(GAMMA), F.col("bin") + 0.5) - OFFSET, F.lit(0.0))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
    return ranked.groupBy(*keys, "measure").agg(F.max("total").alias("total"), at(0.25).alias("low"), at(0.75).alias("high"))


def thresholds(shares: DataFrame) -> DataFrame:
    """The upper limit of every adaptive measure for each language and source."""
    sketch = stored(sketches(shares), "quality-sketches")
    fine, by_lang, all_rows = (quartiles(sketch, keys) for keys in (["lang_key", "source_key"], ["lang_key"], []))
    spread = lambda t: F.struct(F.col("total"), F.col("low"), F.col("high"))

    def blended(own: str, general: tuple[Column, Column]) -> tuple[Column, Column]:
        share = F.col(f"{own}.total") / (F.col(f"{own}.total") + PRIOR)
        return tuple(share * F.col(f"{own}.{q}") + (1 - share) * value for q, value in zip(("low", "high"), general))

    levels = (fine.select("lang_key", "source_key", "measure", spread(fine).alias("fine"))
              .join(by_lang.select("lang_key", "measure", spread(by_lang).alias("lang")), ["lang_key", "measure"])
              .join(all_rows.select("measure", spread(all_rows).alias("corpus")), "measure"))
    low, high = blended("fine", blended("lang", (F.col("corpus.low"), F.col("corpus.high"))))
    floors = F.create_map(*(x for name, floor in ADAPTIVE.items() for x in (F.lit(name), F.lit(floor))))
    limits = levels.select("lang_key", "source_key", "measure", F.struct(low.alias("low"), high.alias("high")).alias("c"), floors[F.col("measure")].alias("floor"))
    limit = F.col("c.high") + FENCE * F.greatest(F.col("c.high") - F.col("c.low"), F.col("floor"))
    return limits.groupBy("lang_key", "source_key").agg(
        *(F.max(F.when(F.col("measure") == name, limit)).alias(f"{name}_limit") for name in ADAPTIVE))


def judged(shares: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``. A group without limits has only rows that the fixed rules reject."""
    within = F.lit(True)
    for name in ADAPTIVE:
        within = within & (F.col(f"shares.{name}") <= F.col(f"{name}_limit"))
    return (shares.join(bounded(limits), ["lang_key", "source_key"], "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))))


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed``, ``kept``.

    A null or empty text has no words and is rejected; null languages and sources form
    groups of their own; repeated rows are judged alike. An empty table gives no rows.
    """
    shares = stored(with_shares(documents.select("doc_id", "lang", "source", measure("text").alias("m"))), "quality-measures")
    limits = stored(thresholds(shares), "quality-limits")
    return judged(shares, limits).select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                                         "m.n_repeat_words", "base_failed", "kept")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    Texts are measured again in the second pass rather than shuffled or stored with
    their measures, so no row is matched by an id that may be null or repeated.
    """
    rows = documents.select(F.struct("*").alias("row"), "lang", "source", measure("text").alias("m"))
    limits = stored(thresholds(with_shares(rows.drop("row"))), "quality-limits")
    return judged(with_shares(rows), limits).filter("kept").select("row.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document in ``folder``."""
    return quality_report(read(spark, folder, "documents"))
