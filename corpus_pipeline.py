"""From raw documents to token ids: quality, near duplicates, benchmark leaks, personal data, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlark.llm.bpe import encode_documents
from ledgerlark.llm.decontamination import remove_contaminated
from ledgerlark.llm.personal_data import mask_personal_data
from ledgerlark.llm.quality import keep_good
from ledgerlark.llm.simhash import one_of_each
from ledgerlark.llm.tables import read, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_contaminated(docs, read(spark, folder, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each reads what the one before it wrote."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
