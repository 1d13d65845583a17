"""Description categoriser: labelled history, lookups, normalisation, TF-IDF, model.

The labelled history is the staged expense rows joined to the category
dimension.  Text normalisation tokenises in the JVM and stems tokens in a
Pandas UDF (Arrow batches, a per-worker cache of distinct tokens); TF-IDF and
the classifier are Spark ML stages, so a fitted model is a ``PipelineModel``
that can be saved, loaded and applied to any DataFrame of normalised text.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (Binarizer, CountVectorizer, ElementwiseProduct, IndexToString, Normalizer,
                                RegexTokenizer, StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions.dates import ntz_micros
from ledgerlark.functions.stemmer import stem_token_lists
from ledgerlark.operators.dimensions import broadcast_if_small

# Rows from this date on form the training history.
TRAINING_SINCE = "2023-01-01 00:00:00"
# A word token: a maximal run of letters, digits or underscore.
TOKEN = r"[\p{L}\p{N}_]+"
# A model term: a token of two or more such characters.
TERM = r"[\p{L}\p{N}_]{2,}"
HOLDOUT_SEED = 42
HOLDOUT_TEST_SHARE = 0.25
# Distinct examples that one training task takes. Each task reports a gradient of all terms and labels in every iteration.
TASK_EXAMPLES = 50_000


def labelled_history(stage: DataFrame, categories: DataFrame, since: str | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows with the category dimension's label (untouched by description tags), and columns named in ``more``."""
    rows = stage if since is None else stage.where(F.col("date") >= F.lit(since).cast("timestamp_ntz"))
    labels = broadcast_if_small(categories.select("subcat_id", F.col("cat_name_subcat_name").alias("label")))
    return rows.join(labels, "subcat_id", "inner").select("exp_id", "user_id", "date", "exp_desc", "label", *more)


def label_frequency(history: DataFrame) -> DataFrame:
    return history.where(F.col("exp_desc").isNotNull()).groupBy("exp_desc", "label").agg(
        F.count(F.lit(1)).alias("rows"))


def most_frequent(freq: DataFrame) -> DataFrame:
    """Per description the label with most rows; ties to the smallest label (code-point order).

    A min over (-rows, label) aggregates partially per task, so a very common
    description does not pile onto one task.
    """
    best = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("label"))).alias("b")
    return freq.groupBy("exp_desc").agg(best).select(
        "exp_desc", F.col("b.label").alias("label"), (-F.col("b.neg_rows")).alias("rows"))


def unusual_labels(history: DataFrame) -> DataFrame:
    """Expenses whose label isn't the one that more than half of their description's rows carry (``new_cat``)."""
    totals = label_frequency(history).groupBy("exp_desc").agg(
        F.max_by("label", "rows").alias("new_cat"), (F.max("rows") / F.sum("rows")).alias("usual_share"))
    mixed = totals.where((F.col("usual_share") > 0.5) & (F.col("usual_share") < 1))
    found = history.join(broadcast_if_small(mixed), "exp_desc").where(F.col("label") != F.col("new_cat"))
    return found.select("exp_id", "group_id", "exp_desc", "label", "new_cat", "usual_share").distinct()


def most_recent(history: DataFrame) -> DataFrame:
    """Per description the label of its latest row; ties to the larger exp_id, then smaller label."""
    h = history.where(F.col("exp_desc").isNotNull())
    key = F.struct((-ntz_micros(F.col("date"))).alias("t"), (-F.col("exp_id")).alias("e"),
                   F.col("label"), F.col("date"), F.col("exp_id"))
    return h.groupBy("exp_desc").agg(F.min(key).alias("b")).select(
        "exp_desc", F.col("b.label").alias("label"), F.col("b.date").alias("date"), F.col("b.exp_id").alias("exp_id"))


# Stems each a-z token of each token list (other tokens pass through).
stem_tokens = F.pandas_udf(stem_token_lists, T.ArrayType(T.StringType()))


def normalise(text: Column) -> Column:
    """Lower-case, tokenise into word runs, stem a-z tokens, and join with single spaces."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(f"({TOKEN})"), 1)
    return F.array_join(stem_tokens(tokens), " ")


def normalised_descriptions(descriptions: DataFrame) -> DataFrame:
    """Distinct non-null descriptions with their normalised text."""
    d = descriptions.where(F.col("exp_desc").isNotNull()).select("exp_desc").distinct()
    return d.select("exp_desc", normalise(F.col("exp_desc")).alias("normalised"))


def tfidf_weights(corpus: DataFrame) -> DataFrame:
    """TF-IDF term weights per distinct description of a corpus of (exp_desc, normalised) rows.

    n = corpus rows, df = rows containing the term (repeats count),
    idf = ln((1 + n) / (1 + df)) + 1, weights L2-normalised per description.
    A column ``w`` says how many rows each row stands for.
    """
    per_desc = corpus.groupBy("exp_desc", "normalised").agg(rows_of(corpus).alias("mult"))
    terms = per_desc.select("exp_desc", "mult",
                            F.explode(F.regexp_extract_all("normalised", F.lit(f"({TERM})"), 1)).alias("term"))
    tf = terms.groupBy("exp_desc", "term", "mult").agg(F.count(F.lit(1)).alias("tf"))
    n = corpus.agg(rows_of(corpus)).first()[0] or 0
    df = tf.groupBy("term").agg(F.sum("mult").alias("df"))
    idf = df.select("term", (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    raw = tf.join(broadcast_if_small(idf), "term").select("exp_desc", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("exp_desc")))
    return raw.select("exp_desc", "term", (F.col("raw") / norm).alias("weight"))


def rows_of(counted: DataFrame) -> Column:
    """How many rows a group stands for: the sum of ``w`` where rows have been counted before."""
    return F.sum("w") if "w" in counted.columns else F.count(F.lit(1))


def holdout_sides(rows: DataFrame, test_share: float = HOLDOUT_TEST_SHARE, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Tag rows 'train' or 'test' by a seeded hash of exp_id, so an expense's rows stay together
    and reruns agree.  With two or more expense ids both sides are kept non-empty."""
    bucket = F.pmod(F.xxhash64(F.col("exp_id"), F.lit(seed)), F.lit(10_000))
    r = rows.withColumn("bucket", bucket)
    cut = int(round(test_share * 10_000))
    # the smallest and the largest bucket tell whether a side is empty
    ends = r.agg(F.min(F.struct("bucket", "exp_id")).alias("lo"), F.max(F.struct("bucket", "exp_id")).alias("hi")).first()
    side = F.when(F.col("bucket") < cut, "test").otherwise("train")
    if ends["lo"] != ends["hi"]:
        if ends["lo"]["bucket"] >= cut:
            side = F.when(F.col("exp_id") == ends["lo"]["exp_id"], "test").otherwise(side)
        elif ends["hi"]["bucket"] < cut:
            side = F.when(F.col("exp_id") == ends["hi"]["exp_id"], "train").otherwise(side)
    return r.withColumn("side", side).drop("bucket")


def examples(history: DataFrame) -> DataFrame:
    """Training examples: each description and label once a side, with the number of rows ``w`` that it stands for.

    Descriptions are normalised after they are grouped, so a very common one costs no more than any other.
    """
    rows = holdout_sides(history.where(F.col("exp_desc").isNotNull()))
    return (rows.groupBy("exp_desc", "label", "side").agg(F.count(F.lit(1)).alias("w"))
            .withColumn("normalised", normalise(F.col("exp_desc"))))


def fingerprint(history: DataFrame) -> str:
    """A text that changes with the descriptions and labels to learn from, whatever their order."""
    seen = history.where(F.col("exp_desc").isNotNull()).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("exp_desc", "label").cast("decimal(38,0)")))
    return "/".join(map(str, seen.first()))


def fit_categoriser(train: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Fit TF-IDF (smoothed idf + 1, L2 norm) and a multinomial L2 logistic regression.

    ``train`` has ``normalised`` text and ``label``, and in ``w`` how many examples a row stands for (else one).
    Rows with the same text and label have the same features, so they are collapsed
    into one weighted row: the weighted log-loss equals the per-row sum and the
    optimiser works on distinct examples only.  The objective is half the
    squared weight norm plus the summed log-loss (inverse strength 1), which in
    Spark's averaged form is ``regParam = 1 / n`` without standardisation.
    """
    grouped = train.groupBy("normalised", "label").agg(rows_of(train).cast("double").alias("w"))
    tok = RegexTokenizer(inputCol="normalised", outputCol="terms", pattern=TERM, gaps=False, toLowercase=False)
    cv = CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=(1 << 31) - 1)  # every term
    idx = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    base = Pipeline(stages=[tok, cv, idx]).fit(grouped)
    counted = base.transform(grouped).cache()
    n, rows = counted.agg(F.coalesce(F.sum("w"), F.lit(0.0)), F.count(F.lit(1))).first()
    # document frequencies of all terms: one vector, summed where the rows are
    held = Binarizer(threshold=0.0, inputCol="tf", outputCol="held").transform(counted)
    df = held.agg(Summarizer.metrics("sum").summary(F.col("held"), F.col("w")).alias("s")).first()["s"]["sum"]
    scale = Vectors.dense(np.log((1.0 + n) / (1.0 + df.toArray())) + 1.0)
    weigh = ElementwiseProduct(inputCol="tf", outputCol="raw", scalingVec=scale)
    norm = Normalizer(inputCol="raw", outputCol="features", p=2.0)
    feats = norm.transform(weigh.transform(counted)).coalesce(max(1, -(-rows // TASK_EXAMPLES)))
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", family="multinomial",
                            regParam=1.0 / max(n, 1.0), elasticNetParam=0.0, standardization=False,
                            maxIter=max_iter, tol=1e-6)
    lr_model = lr.fit(feats)
    # the summary of a two-label training holds the session, so the model could not be sent to executors with it
    lr_model._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
    counted.unpersist()
    labels = IndexToString(inputCol="prediction", outputCol="category", labels=base.stages[2].labels)
    return PipelineModel(stages=[base.stages[0], base.stages[1], weigh, norm, lr_model, labels])


def score(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted label and its probability for rows carrying ``normalised`` text."""
    out = model.transform(texts)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)
