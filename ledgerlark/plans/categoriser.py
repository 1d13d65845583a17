"""Categoriser jobs: history lookups, normalisation, TF-IDF, training, scoring, categorising entries."""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import categoriser as cat
from ledgerlark.operators.dimensions import category_dimension
from ledgerlark.plans.reports import staged
from ledgerlark.session import shared_dir
from ledgerlark.sources.sinks import overwrite_table, run_warehouse, warehouse_root
from ledgerlark.sources.tables import read_table, table_path
from ledgerlark.sources.versions import exists

log = logging.getLogger("ledgerlark")


def _categories(spark: SparkSession, folder: str) -> DataFrame:
    return category_dimension(read_table(spark, folder, "category_tree"))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled live history from the training cut-off on, one row per participant row."""
    return cat.labelled_history(staged(spark, folder), _categories(spark, folder), cat.TRAINING_SINCE)


def label_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return cat.label_frequency(cat.labelled_history(staged(spark, folder), _categories(spark, folder)))


def most_frequent_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.most_frequent(label_frequency(spark, folder))


def most_recent_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.most_recent(training_set(spark, folder))


def normalise_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return cat.normalised_descriptions(read_table(spark, folder, "expense_fact"))


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    return cat.tfidf_weights(cat.examples(training_set(spark, folder)))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return cat.holdout_sides(training_set(spark, folder)).select("exp_id", "user_id", "label", "side")


def model_path(spark: SparkSession, folder: str, warehouse: str | None = None) -> str:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark, warehouse)}/categoriser/{tag}"


def train_categoriser(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Fit on the train side, score the test side, refit on all rows, save that model, its vocabulary and
    a fingerprint of what it learnt from, and return one row of sizes and accuracies."""
    path = model_path(spark, folder, warehouse)
    shared_dir(spark)
    # The labelled examples feed several fits and evaluations: cut their lineage once.
    data = cat.examples(training_set(spark, folder)).select("normalised", "label", "side", "w").checkpoint()
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")

    def accuracy(model: PipelineModel, rows: DataFrame) -> float:
        hit = (F.col("label") == F.col("category")).cast("double") * F.col("w")
        return cat.score(model, rows).agg(F.sum(hit) / F.sum("w")).first()[0] or 0.0

    holdout_model = cat.fit_categoriser(train)
    holdout = accuracy(holdout_model, test)
    full_model = cat.fit_categoriser(data)
    insample = accuracy(full_model, data)
    full_model.write().overwrite().save(f"{path}/model")
    save = lambda values, name: spark.createDataFrame([(v,) for v in values], "value string").write.mode("overwrite").parquet(f"{path}/{name}")
    save(cat.vocabulary(full_model), "vocabulary")
    save([cat.fingerprint(training_set(spark, folder))], "fingerprint")
    top = train.groupBy("label").agg(F.sum("w").alias("n")).orderBy(F.desc("n"), "label").first()
    in_test = F.when(F.col("side") == "test", F.col("w")).otherwise(0)
    stats = data.agg(
        (F.coalesce(F.sum("w"), F.lit(0)) - F.coalesce(F.sum(in_test), F.lit(0))).alias("n_train"),
        F.coalesce(F.sum(in_test), F.lit(0)).alias("n_test"),
        F.count_distinct("label").cast("int").alias("n_classes"),
        (F.coalesce(F.sum(F.when(F.col("label") == F.lit(top["label"] if top else None), in_test)), F.lit(0))
         / F.greatest(F.sum(in_test), F.lit(1))).alias("majority_accuracy"),
    )
    log.info("categoriser saved to %s: holdout %.4f, in-sample %.4f", path, holdout, insample)
    return stats.select("n_train", "n_test", "n_classes", F.lit(float(holdout)).alias("holdout_accuracy"),
                        F.lit(float(insample)).alias("insample_accuracy"), "majority_accuracy")


def current_model(spark: SparkSession, folder: str, warehouse: str | None = None) -> PipelineModel:
    """The saved full-data model for this folder; it is trained first when absent or when the labelled history has changed."""
    path = model_path(spark, folder, warehouse)
    learnt = spark.read.parquet(f"{path}/fingerprint").first()[0] if exists(spark, f"{path}/fingerprint/_SUCCESS") else None
    if learnt != cat.fingerprint(training_set(spark, folder)):
        train_categoriser(spark, folder, warehouse)
    return PipelineModel.load(f"{path}/model")


def entry_texts(entries: DataFrame) -> DataFrame:
    """Entry rows with a description and their lookup text: description plus code, trimmed."""
    return entries.where(F.col("description").isNotNull()).select(
        "row_id", F.trim(F.concat(F.col("description"), F.lit(" "), F.coalesce(F.col("code"), F.lit("")))).alias("text"))


def score_texts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Score distinct texts: predicted label and its probability."""
    d = texts.select("text").distinct().withColumn("normalised", cat.normalise(F.col("text")))
    return cat.score(model, d).select("text", "category", "confidence")


def score_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    model = current_model(spark, folder)
    return score_texts(model, entry_texts(read_table(spark, folder, "entry_rows")))


def categorised(spark: SparkSession, folder: str, entries: DataFrame) -> DataFrame:
    """The category of each entry with a description: the most frequent past label for known texts
    (confidence 1), the model's for the rest. Texts grow with the entries, so their tables are never broadcast."""
    texts = entry_texts(entries)
    history = cat.labelled_history(staged(spark, folder), _categories(spark, folder))
    batch = texts.select(F.col("text").alias("exp_desc")).distinct()
    known = cat.most_frequent(cat.label_frequency(history.join(batch, "exp_desc", "left_semi")))
    known = known.select(F.col("exp_desc").alias("text"), F.col("label").alias("h_category"))
    looked = texts.join(known.hint("merge"), "text", "left")
    scored = score_texts(current_model(spark, folder), looked.where(F.col("h_category").isNull()).select("text"))
    return looked.join(scored.hint("merge"), "text", "left").select(
        "row_id", "text",
        F.coalesce(F.col("h_category"), F.col("category")).alias("category"),
        F.when(F.col("h_category").isNotNull(), F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.when(F.col("h_category").isNotNull(), "history").otherwise("model").alias("source"),
    )


def categorise_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill categories for all entry rows and write them back beside each row."""
    path = out or f"{warehouse_root(spark)}/entry_categories"
    categorised(spark, folder, read_table(spark, folder, "entry_rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: Cells of a bulk edit row, all text.
EDIT_CELLS = ("exp_id", "delete_flag", "new_desc", "new_details", "new_cost", "new_paid_0", "new_owed_0", "new_paid_1", "new_owed_1",
              "new_cat", "new_currency")


def review_categories(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Find spending filed under another category than its description usually has.

    The corrections are written as rows of the bulk edit sheet, in ``expense_edits.parquet``, ready for the job that applies edits.
    """
    history = cat.labelled_history(staged(spark, folder), _categories(spark, folder), more=("group_id",))
    root = run_warehouse(spark, warehouse)
    found = overwrite_table(cat.unusual_labels(history), root, "unusual_categories")
    given = {"exp_id": F.col("exp_id").cast("string"), "new_cat": F.col("new_cat")}
    edits = found.groupBy("exp_id").agg(F.min("new_cat").alias("new_cat")).select(
        F.monotonically_increasing_id().alias("row_id"), *(given.get(cell, F.lit(None).cast("string")).alias(cell) for cell in EDIT_CELLS))
    edits.write.mode("overwrite").parquet(table_path(root, "expense_edits"))
    return found
